SELECT anomaly_id, entity_type, entity_id, anomaly_type, severity, score, detected_at
FROM anomaly_records ORDER BY score DESC, anomaly_id LIMIT 20
