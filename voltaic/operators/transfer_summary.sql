WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, forecast_date ORDER BY created_at DESC, forecast_id) AS rn
    FROM daily_demand_forecasts WHERE model_version = 'gbt_v2.4'
  ) x WHERE rn = 1 AND forecast_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-07'
), dem AS (SELECT station_id, CAST(ceil(round(sum(predicted_swaps), 6)) AS BIGINT) AS expected_demand FROM f GROUP BY 1),
balance AS (
  SELECT s.station_id, s.name, s.latitude, s.longitude, s.inventory_count,
         CAST(coalesce(dem.expected_demand, 0) AS BIGINT) AS expected_demand,
         CAST(greatest(0, s.inventory_count - coalesce(dem.expected_demand, 0)) AS BIGINT) AS surplus,
         CAST(greatest(0, coalesce(dem.expected_demand, 0) - s.inventory_count) AS BIGINT) AS shortfall
  FROM clean_stations s LEFT JOIN dem USING (station_id)
),
plan AS (SELECT * FROM inventory_transfers WHERE recommended_at = (SELECT max(recommended_at) FROM inventory_transfers))
SELECT (SELECT max(recommended_at) FROM inventory_transfers) AS run_at, count(*) AS transfers,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS packs_moved,
       CAST(coalesce(sum(least(quantity, coalesce(b.shortfall, 0))), 0) AS BIGINT) AS shortfall_prevented
FROM plan LEFT JOIN balance b ON b.station_id = plan.to_station_id
