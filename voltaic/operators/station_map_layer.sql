SELECT station_id, name, latitude, longitude, capacity, rha(inventory_count / greatest(capacity, 1), 4) AS value
FROM clean_stations
