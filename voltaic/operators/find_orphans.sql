SELECT 'batteries' AS child_table, 'current_station_id' AS child_column, c.current_station_id AS value, count(*) AS rows
FROM batteries c
WHERE c.current_station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations p WHERE p.station_id = c.current_station_id)
GROUP BY c.current_station_id
UNION ALL
SELECT 'swap_events' AS child_table, 'station_id' AS child_column, c.station_id AS value, count(*) AS rows
FROM swap_events c
WHERE c.station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations p WHERE p.station_id = c.station_id)
GROUP BY c.station_id
UNION ALL
SELECT 'swap_events' AS child_table, 'battery_in_id' AS child_column, c.battery_in_id AS value, count(*) AS rows
FROM swap_events c
WHERE c.battery_in_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM batteries p WHERE p.battery_id = c.battery_in_id)
GROUP BY c.battery_in_id
UNION ALL
SELECT 'swap_events' AS child_table, 'battery_out_id' AS child_column, c.battery_out_id AS value, count(*) AS rows
FROM swap_events c
WHERE c.battery_out_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM batteries p WHERE p.battery_id = c.battery_out_id)
GROUP BY c.battery_out_id
UNION ALL
SELECT 'swap_events' AS child_table, 'vehicle_id' AS child_column, c.vehicle_id AS value, count(*) AS rows
FROM swap_events c
WHERE c.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
GROUP BY c.vehicle_id
UNION ALL
SELECT 'daily_demand_forecasts' AS child_table, 'station_id' AS child_column, c.station_id AS value, count(*) AS rows
FROM daily_demand_forecasts c
WHERE c.station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations p WHERE p.station_id = c.station_id)
GROUP BY c.station_id
UNION ALL
SELECT 'inventory_transfers' AS child_table, 'from_station_id' AS child_column, c.from_station_id AS value, count(*) AS rows
FROM inventory_transfers c
WHERE c.from_station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations p WHERE p.station_id = c.from_station_id)
GROUP BY c.from_station_id
UNION ALL
SELECT 'inventory_transfers' AS child_table, 'to_station_id' AS child_column, c.to_station_id AS value, count(*) AS rows
FROM inventory_transfers c
WHERE c.to_station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations p WHERE p.station_id = c.to_station_id)
GROUP BY c.to_station_id
