WITH r AS (
  SELECT DISTINCT ON (reading_id) * FROM battery_readings
  WHERE reading_at <= TIMESTAMPTZ '2025-12-31 23:59:59+00' AND soh IS NOT NULL
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id ORDER BY reading_at DESC, received_at DESC, reading_id) AS rn FROM r
  ) x WHERE rn = 1
), j AS (
  SELECT b.*, w.battery_id AS hit, w.soh AS new_soh, CAST(w.cycle_count AS INTEGER) AS new_cycles,
         w.thermal_stress_score AS new_stress,
         CAST((CASE WHEN w.soh < 0.7 THEN 40 WHEN w.soh < 0.8 THEN 20 ELSE 0 END)
            + (CASE WHEN w.cycle_count > 1500 THEN 30 WHEN w.cycle_count > 1000 THEN 15 ELSE 0 END)
            + (CASE WHEN coalesce(w.thermal_stress_score, 0) > 0.7 THEN 20 WHEN coalesce(w.thermal_stress_score, 0) > 0.4 THEN 10 ELSE 0 END)
            + (CASE WHEN date_diff('day', b.manufacturing_date, DATE '2025-12-31') > 1460 THEN 10 ELSE 0 END) AS INTEGER) AS pts
  FROM clean_batteries b LEFT JOIN w ON w.battery_id = b.battery_id
)
SELECT battery_id, manufacturing_date, chemistry_type,
       CASE WHEN hit IS NOT NULL THEN new_cycles ELSE cycle_count END AS cycle_count,
       CASE WHEN hit IS NOT NULL THEN new_soh ELSE current_health END AS current_health,
       nominal_capacity_kwh, current_station_id, status,
       CASE WHEN hit IS NOT NULL THEN new_stress ELSE thermal_stress_score END AS thermal_stress_score,
       CASE WHEN hit IS NOT NULL THEN (CASE WHEN pts >= 70 THEN 'critical' WHEN pts >= 40 THEN 'high'
                                            WHEN pts >= 20 THEN 'moderate' ELSE 'low' END)
            ELSE replacement_risk END AS replacement_risk,
       avg_temperature, peak_temperature, last_swap_at, created_at,
       CASE WHEN hit IS NOT NULL THEN TIMESTAMPTZ '2025-12-31 23:59:59+00' ELSE updated_at END AS updated_at
FROM j
