-- cte: clean_stations
SELECT * EXCLUDE (_k, _rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY _k) AS _rn
  FROM (SELECT *, row_number() OVER () AS _k FROM stations) s
  WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND (isfinite(latitude) OR isinf(latitude)) AND (isfinite(longitude) OR isinf(longitude))
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND capacity > 0 AND inventory_count >= 0 AND inventory_count <= capacity
) t WHERE _rn = 1
-- cte: clean_batteries
SELECT * EXCLUDE (_k, _rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY battery_id ORDER BY _k) AS _rn
  FROM (SELECT *, row_number() OVER () AS _k FROM batteries) s
  WHERE battery_id IS NOT NULL AND current_health IS NOT NULL AND (isfinite(current_health) OR isinf(current_health))
    AND current_health BETWEEN 0 AND 1 AND cycle_count >= 0
    AND chemistry_type IN ('LFP', 'NMC', 'LTO', 'LMFP')
) t WHERE _rn = 1
-- cte: clean_vehicles
SELECT * EXCLUDE (_k, _rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY _k) AS _rn
  FROM (SELECT *, row_number() OVER () AS _k FROM vehicles) s
) t WHERE _rn = 1
-- cte: clean_events
SELECT * EXCLUDE (_k, _rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _k) AS _rn
  FROM (SELECT *, row_number() OVER () AS _k FROM swap_events) s
  WHERE event_id IS NOT NULL AND station_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND duration_seconds > 0 AND energy_delivered_kwh >= 0 AND (isfinite(energy_delivered_kwh) OR isinf(energy_delivered_kwh))
    AND coalesce(battery_in_id <> battery_out_id, true)
) t WHERE _rn = 1
-- cte: first_stations
SELECT * EXCLUDE (_k, _rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY _k) AS _rn
  FROM (SELECT *, row_number() OVER () AS _k FROM stations) s
) t WHERE _rn = 1
-- cte: first_batteries
SELECT * EXCLUDE (_k, _rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY battery_id ORDER BY _k) AS _rn
  FROM (SELECT *, row_number() OVER () AS _k FROM batteries) s
) t WHERE _rn = 1
