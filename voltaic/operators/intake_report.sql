SELECT 'stations' AS table_name, count(*) AS rows_in, (SELECT count(*) FROM clean_stations) AS rows_out,
       count(*) - count(*) FILTER (WHERE ok) AS invalid, count(*) FILTER (WHERE ok) - (SELECT count(*) FROM clean_stations) AS repeated, CAST([] AS VARCHAR[]) AS missing_columns
FROM (SELECT station_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND capacity > 0
             AND inventory_count BETWEEN 0 AND capacity AS ok FROM stations)
UNION ALL
SELECT 'batteries', count(*), (SELECT count(*) FROM clean_batteries), count(*) - count(*) FILTER (WHERE ok),
       count(*) FILTER (WHERE ok) - (SELECT count(*) FROM clean_batteries), []
FROM (SELECT battery_id IS NOT NULL AND current_health BETWEEN 0 AND 1 AND cycle_count >= 0 AND chemistry_type IN ('LFP', 'NMC', 'LTO', 'LMFP') AS ok FROM batteries)
UNION ALL
SELECT 'vehicles', count(*), (SELECT count(*) FROM clean_vehicles), 0, count(*) - (SELECT count(*) FROM clean_vehicles), [] FROM vehicles
UNION ALL
SELECT 'swap_events', count(*), (SELECT count(*) FROM clean_events), count(*) - count(*) FILTER (WHERE ok),
       count(*) FILTER (WHERE ok) - (SELECT count(*) FROM clean_events), []
FROM (SELECT event_id IS NOT NULL AND station_id IS NOT NULL AND "timestamp" IS NOT NULL AND duration_seconds > 0
             AND energy_delivered_kwh >= 0 AND (isfinite(energy_delivered_kwh) OR isinf(energy_delivered_kwh))
             AND coalesce(battery_in_id <> battery_out_id, true) AS ok FROM swap_events)
