WITH b AS (
  SELECT battery_id, CAST(current_health AS DOUBLE) AS current_health, CAST(cycle_count AS DOUBLE) AS cycle_count,
         CAST(thermal_stress_score AS DOUBLE) AS thermal_stress_score, CAST(avg_temperature AS DOUBLE) AS avg_temperature,
         CAST(peak_temperature AS DOUBLE) AS peak_temperature,
         (1 - current_health) / greatest(cycle_count, 1) * 100 AS degradation_rate
  FROM clean_batteries
), m AS (
  SELECT median(current_health) AS m1, median(cycle_count) AS m2, median(thermal_stress_score) AS m3,
         median(avg_temperature) AS m4, median(peak_temperature) AS m5, median(degradation_rate) AS m6
  FROM b
)
SELECT battery_id, coalesce(current_health, m1) AS current_health, coalesce(cycle_count, m2) AS cycle_count,
       coalesce(thermal_stress_score, m3) AS thermal_stress_score, coalesce(avg_temperature, m4) AS avg_temperature,
       coalesce(peak_temperature, m5) AS peak_temperature, coalesce(degradation_rate, m6) AS degradation_rate
FROM b, m
