WITH p AS (
  SELECT battery_id, CAST(
      (CASE WHEN current_health < 0.7 THEN 40 WHEN current_health < 0.8 THEN 20 ELSE 0 END)
    + (CASE WHEN cycle_count > 1500 THEN 30 WHEN cycle_count > 1000 THEN 15 ELSE 0 END)
    + (CASE WHEN coalesce(thermal_stress_score, 0) > 0.7 THEN 20 WHEN coalesce(thermal_stress_score, 0) > 0.4 THEN 10 ELSE 0 END)
    + (CASE WHEN date_diff('day', manufacturing_date, DATE '2025-12-31') > 1460 THEN 10 ELSE 0 END) AS INTEGER) AS pts
  FROM clean_batteries
)
SELECT battery_id, pts AS risk_points,
       CASE WHEN pts >= 70 THEN 'critical' WHEN pts >= 40 THEN 'high' WHEN pts >= 20 THEN 'moderate' ELSE 'low' END AS risk_level
FROM p
