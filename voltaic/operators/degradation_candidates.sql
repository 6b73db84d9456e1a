SELECT battery_id, current_health, cycle_count, chemistry_type, current_station_id
FROM clean_batteries WHERE status = 'active' AND current_health <= 0.75 ORDER BY current_health, battery_id
