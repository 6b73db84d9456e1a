WITH s AS (SELECT *, inventory_count / greatest(capacity, 1) AS u FROM first_stations)
SELECT station_id, 'station' AS entity_type,
       CASE WHEN u > 0.98 THEN 'inventory_discrepancy' ELSE 'critical_low_inventory' END AS anomaly_type,
       CASE WHEN u > 0.98 THEN 'warning' ELSE 'critical' END AS severity,
       CASE WHEN u > 0.98 THEN 0.85 ELSE 0.95 END::DOUBLE AS score,
       rha(u * 100, 0) AS utilization_pct
FROM s WHERE u > 0.98 OR (u < 0.05 AND status = 'operational')
