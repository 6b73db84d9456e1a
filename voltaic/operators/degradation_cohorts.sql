SELECT chemistry_type, CAST(date_trunc('quarter', manufacturing_date) AS DATE) AS manufacture_quarter,
       count(*) AS cohort_size,
       rha(avg(current_health), 4) AS avg_soh,
       rha(quantile_cont(current_health, 0.5), 4) AS median_soh,
       rha(quantile_cont(current_health, 0.25), 4) AS p25_soh,
       rha(quantile_cont(current_health, 0.75), 4) AS p75_soh,
       rha(avg(CASE WHEN cycle_count > 0 THEN (1 - current_health) / cycle_count * 100 ELSE 0 END), 5) AS avg_deg_rate,
       count(*) FILTER (WHERE replacement_risk = 'critical') AS critical_count,
       rha(avg(date_diff('day', manufacturing_date, DATE '2025-12-31')), 0) AS avg_age_days
FROM clean_batteries WHERE status IN ('active', 'charging')
GROUP BY 1, 2 ORDER BY 1, 2
