SELECT row_number() OVER (ORDER BY battery_id) AS position, battery_id, manufacturing_date, chemistry_type, cycle_count, current_health,
       nominal_capacity_kwh, current_station_id, status, coalesce(thermal_stress_score, 0.0) AS thermal_stress_score,
       coalesce(replacement_risk, 'low') AS replacement_risk, coalesce(avg_temperature, 25.0) AS avg_temperature,
       coalesce(peak_temperature, 35.0) AS peak_temperature, last_swap_at,
       CAST(date_diff('day', manufacturing_date, DATE '2025-12-31') AS INTEGER) AS age_days,
       CASE WHEN current_health >= 0.9 THEN 'Excellent' WHEN current_health >= 0.8 THEN 'Good' WHEN current_health >= 0.7 THEN 'Fair'
            WHEN current_health >= 0.6 THEN 'Degraded' ELSE 'End-of-Life' END AS soh_category,
       status = 'active' AND current_health >= 0.70 AND coalesce(replacement_risk, 'low') <> 'critical' AS is_eligible_for_swap
FROM clean_batteries ORDER BY battery_id LIMIT 50
