SELECT station_id, name, city, inventory_count, capacity, rha(u * 100, 1) AS utilization_pct
FROM (SELECT *, inventory_count / greatest(capacity, 1) AS u FROM clean_stations) s
WHERE u < 0.25 ORDER BY u, station_id LIMIT 20
