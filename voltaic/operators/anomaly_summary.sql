SELECT entity_type, anomaly_type, severity, count(*) AS anomaly_count, rha(avg(score), 3) AS avg_score,
       max(score) AS max_score, min(detected_at) AS first_detected, max(detected_at) AS last_detected,
       count(*) FILTER (WHERE is_resolved) AS resolved_count
FROM anomaly_records
WHERE detected_at >= TIMESTAMPTZ '2025-12-24 23:59:59+00' AND detected_at <= TIMESTAMPTZ '2025-12-31 23:59:59+00'
GROUP BY 1, 2, 3 ORDER BY severity DESC, anomaly_count DESC, entity_type, anomaly_type
