WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, forecast_date ORDER BY created_at DESC, forecast_id) AS rn
    FROM daily_demand_forecasts WHERE model_version = 'gbt_v2.4'
  ) x WHERE rn = 1
)
SELECT forecast_date, rha(sum(predicted_swaps) * 1.0, 0) AS predicted_swaps, rha(sum(predicted_swaps) * 1.0 * 30, 0) AS predicted_revenue_inr,
       count(*) AS stations
FROM f GROUP BY 1
