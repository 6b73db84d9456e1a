SELECT event_id, "timestamp", station_id, vehicle_id, anomaly_score, outcome
FROM clean_events WHERE is_anomalous ORDER BY "timestamp" DESC, event_id LIMIT 500
