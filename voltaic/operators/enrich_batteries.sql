SELECT battery_id,
       CASE WHEN current_health IS NULL THEN NULL ELSE least(greatest(current_health, 0.0), 1.0) END AS current_health,
       thermal_stress_score, replacement_risk, avg_temperature, peak_temperature
FROM first_batteries
