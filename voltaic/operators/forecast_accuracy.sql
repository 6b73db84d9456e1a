WITH dd AS (SELECT station_id, CAST(timezone('UTC', "timestamp") AS DATE) AS forecast_date, count(*) AS n FROM clean_events WHERE outcome = 'success' GROUP BY 1, 2),
f AS (
  SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS made FROM daily_demand_forecasts
  WHERE forecast_date <= DATE '2025-12-31' AND CAST(timezone('UTC', created_at) AS DATE) <= forecast_date
  QUALIFY row_number() OVER (PARTITION BY station_id, forecast_date, model_version ORDER BY created_at DESC, forecast_id) = 1
),
j AS (SELECT f.*, coalesce(n, 0) AS y, predicted_swaps AS p FROM f LEFT JOIN dd USING (station_id, forecast_date))
SELECT model_version, CAST(forecast_date - made AS INT) AS days_ahead, count(*) AS forecasts, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       100 * avg(abs(y - p) / greatest(y, 1)) AS mape, avg(p - y) AS bias, avg(CAST(coalesce(y BETWEEN confidence_lower AND confidence_upper, false) AS INT)) AS coverage
FROM j GROUP BY 1, 2
