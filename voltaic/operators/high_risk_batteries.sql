SELECT battery_id, replacement_risk, CASE WHEN replacement_risk = 'high' THEN 1 ELSE 2 END AS risk_order,
       current_health, cycle_count, status
FROM clean_batteries WHERE replacement_risk IN ('high', 'critical') ORDER BY risk_order, battery_id
