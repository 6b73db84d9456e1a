WITH f AS (
  SELECT 'stations' AS dataset, 'error' AS level, 'no_rows' AS rule, CAST(NULL AS VARCHAR) AS column_name,
         CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS n FROM stations
  UNION ALL SELECT 'stations', 'error', 'fractional_integer', 'capacity', count(*) FILTER (WHERE capacity IS NOT NULL AND capacity <> floor(capacity)) FROM stations
  UNION ALL SELECT 'stations', 'error', 'fractional_integer', 'inventory_count', count(*) FILTER (WHERE inventory_count IS NOT NULL AND inventory_count <> floor(inventory_count)) FROM stations
  UNION ALL SELECT 'stations', 'error', 'latitude_range', 'latitude', count(*) FILTER (WHERE latitude < -90 OR latitude > 90) FROM stations
  UNION ALL SELECT 'stations', 'error', 'longitude_range', 'longitude', count(*) FILTER (WHERE longitude < -180 OR longitude > 180) FROM stations
  UNION ALL SELECT 'stations', 'warning', 'null_numeric', 'capacity', count(*) FILTER (WHERE capacity IS NULL) FROM stations
  UNION ALL SELECT 'stations', 'warning', 'null_numeric', 'inventory_count', count(*) FILTER (WHERE inventory_count IS NULL) FROM stations
  UNION ALL SELECT 'stations', 'warning', 'null_numeric', 'latitude', count(*) FILTER (WHERE latitude IS NULL OR NOT (isfinite(latitude) OR isinf(latitude))) FROM stations
  UNION ALL SELECT 'stations', 'warning', 'null_numeric', 'longitude', count(*) FILTER (WHERE longitude IS NULL OR NOT (isfinite(longitude) OR isinf(longitude))) FROM stations
  UNION ALL SELECT 'stations', 'warning', 'inventory_over_capacity', 'inventory_count', count(*) FILTER (WHERE inventory_count > capacity) FROM stations
  UNION ALL SELECT 'batteries', 'error', 'no_rows', NULL, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM batteries
  UNION ALL SELECT 'batteries', 'error', 'fractional_integer', 'cycle_count', count(*) FILTER (WHERE cycle_count IS NOT NULL AND cycle_count <> floor(cycle_count)) FROM batteries
  UNION ALL SELECT 'batteries', 'warning', 'null_numeric', 'current_health', count(*) FILTER (WHERE current_health IS NULL OR NOT (isfinite(current_health) OR isinf(current_health))) FROM batteries
  UNION ALL SELECT 'batteries', 'warning', 'null_numeric', 'cycle_count', count(*) FILTER (WHERE cycle_count IS NULL) FROM batteries
  UNION ALL SELECT 'batteries', 'warning', 'soh_out_of_range', 'current_health', count(*) FILTER (WHERE current_health < 0 OR current_health > 1) FROM batteries
  UNION ALL SELECT 'batteries', 'warning', 'unknown_chemistry', 'chemistry_type',
         count(DISTINCT chemistry_type) FILTER (WHERE chemistry_type IS NOT NULL AND chemistry_type NOT IN ('LFP', 'NMC', 'LTO', 'LMFP')) FROM batteries
  UNION ALL SELECT 'swap_events', 'error', 'no_rows', NULL, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM swap_events
  UNION ALL SELECT 'swap_events', 'error', 'fractional_integer', 'duration_seconds', count(*) FILTER (WHERE duration_seconds IS NOT NULL AND duration_seconds <> floor(duration_seconds)) FROM swap_events
  UNION ALL SELECT 'swap_events', 'warning', 'null_numeric', 'duration_seconds', count(*) FILTER (WHERE duration_seconds IS NULL) FROM swap_events
  UNION ALL SELECT 'swap_events', 'warning', 'null_numeric', 'energy_delivered_kwh', count(*) FILTER (WHERE energy_delivered_kwh IS NULL OR NOT (isfinite(energy_delivered_kwh) OR isinf(energy_delivered_kwh))) FROM swap_events
  UNION ALL SELECT 'swap_events', 'warning', 'null_numeric', 'revenue_inr', count(*) FILTER (WHERE revenue_inr IS NULL OR NOT (isfinite(revenue_inr) OR isinf(revenue_inr))) FROM swap_events
), found AS (SELECT * FROM f WHERE n > 0)
SELECT dataset, level, rule, column_name, CAST(n AS BIGINT) AS n,
       NOT bool_or(level = 'error') OVER (PARTITION BY dataset) AS valid
FROM found
