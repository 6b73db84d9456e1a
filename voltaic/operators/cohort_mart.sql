WITH g AS (
  SELECT chemistry_type, CAST(year(manufacturing_date) AS INTEGER) AS manufacture_year,
         CAST(quarter(manufacturing_date) AS INTEGER) AS manufacture_quarter, count(*) AS cohort_size,
         avg(current_health) AS avg_soh, quantile_cont(current_health, 0.5) AS median_soh,
         quantile_cont(current_health, 0.25) AS p25_soh, quantile_cont(current_health, 0.75) AS p75_soh,
         avg(CASE WHEN cycle_count > 0 THEN (1 - current_health) / cycle_count * 100 END) AS avg_degradation_rate,
         avg(thermal_stress_score) AS avg_thermal_stress,
         count(*) FILTER (WHERE replacement_risk IN ('high', 'critical')) AS high_risk_count,
         avg(date_diff('day', manufacturing_date, DATE '2025-12-31')) AS avg_age_days
  FROM clean_batteries WHERE status <> 'retired' GROUP BY 1, 2, 3
)
SELECT *, high_risk_count / cohort_size AS high_risk_fraction,
       CAST(rank() OVER (PARTITION BY chemistry_type ORDER BY avg_soh DESC) AS INTEGER) AS soh_rank_within_chemistry
FROM g
