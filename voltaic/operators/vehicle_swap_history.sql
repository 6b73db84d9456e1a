SELECT vehicle_id, CAST(rn AS INTEGER) AS recency_rank, event_id, "timestamp", station_id, outcome, revenue_inr
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY "timestamp" DESC, event_id) AS rn FROM clean_events) e
WHERE rn <= 100
