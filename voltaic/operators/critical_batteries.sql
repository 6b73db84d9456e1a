SELECT battery_id, chemistry_type, current_health, cycle_count, status, current_station_id
FROM clean_batteries WHERE replacement_risk = 'critical'
