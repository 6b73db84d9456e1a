SELECT current_station_id AS station_id, count(*) AS battery_count FROM clean_batteries
WHERE current_station_id IS NOT NULL GROUP BY 1
