WITH b AS (
  SELECT *, rha((1 - current_health) / greatest(cycle_count, 1) * 100, 4) AS dr, date_diff('day', manufacturing_date, DATE '2025-12-31') AS age,
         coalesce(thermal_stress_score, 0.0) AS st, coalesce(peak_temperature, 35.0) AS pk
  FROM clean_batteries
), g AS (
  SELECT *, CAST(trunc(greatest(0.0, current_health - 0.6) / greatest(dr / 100, 1e-6)) AS BIGINT) AS rc FROM b
), h AS (
  SELECT *, CAST(trunc(rc * age / greatest(cycle_count, 1)) AS BIGINT) AS dd,
         list_filter([CASE WHEN current_health < 0.7 THEN 'soh_below_70' END, CASE WHEN st > 0.6 THEN 'thermal_above_06' END,
                      CASE WHEN cycle_count > 1500 THEN 'cycles_above_1500' END, CASE WHEN pk > 45 THEN 'peak_above_45' END],
                     lambda x: x IS NOT NULL) AS adv
  FROM g
)
SELECT battery_id, current_health, CASE WHEN current_health >= 0.9 THEN 'Excellent' WHEN current_health >= 0.8 THEN 'Good' WHEN current_health >= 0.7 THEN 'Fair' WHEN current_health >= 0.6 THEN 'Degraded' ELSE 'End-of-Life' END AS soh_category, cycle_count, replacement_risk, dr AS degradation_rate,
       rc AS remaining_cycles,
       CASE WHEN rc > 0 AND dd <= date_diff('day', DATE '2025-12-31', DATE '9999-12-31') THEN DATE '2025-12-31' + CAST(dd AS INTEGER) END AS end_of_life_date,
       CASE WHEN len(adv) = 0 THEN ['healthy'] ELSE adv END AS advice
FROM h
