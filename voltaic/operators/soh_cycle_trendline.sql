SELECT replacement_risk, count(*) AS n, regr_slope(current_health, cycle_count) AS slope,
       regr_intercept(current_health, cycle_count) AS intercept,
       CASE WHEN var_pop(current_health) = 0 THEN 0.0 ELSE regr_r2(current_health, cycle_count) END AS r2
FROM clean_batteries WHERE current_health IS NOT NULL AND cycle_count IS NOT NULL
GROUP BY 1 HAVING count(*) > 10 AND min(cycle_count) < max(cycle_count)
