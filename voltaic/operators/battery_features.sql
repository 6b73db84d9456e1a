SELECT battery_id, CAST(date_diff('day', manufacturing_date, DATE '2025-12-31') AS INTEGER) AS age_days, CASE WHEN current_health >= 0.9 THEN 'Excellent' WHEN current_health >= 0.8 THEN 'Good' WHEN current_health >= 0.7 THEN 'Fair' WHEN current_health >= 0.6 THEN 'Degraded' ELSE 'End-of-Life' END AS soh_category,
       (1 - current_health) / greatest(cycle_count, 1) * 100 AS degradation_rate,
       CAST(trunc(greatest(current_health - 0.6, 0) / greatest((1 - current_health) / greatest(cycle_count, 1) * 100, 1e-6) * 100) AS BIGINT) AS estimated_remaining_cycles
FROM clean_batteries
