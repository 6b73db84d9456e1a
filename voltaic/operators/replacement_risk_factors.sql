WITH b AS (
  SELECT battery_id, current_health AS soh, cycle_count AS cyc, coalesce(thermal_stress_score, 0.0) AS st, date_diff('day', manufacturing_date, DATE '2025-12-31') AS age
  FROM clean_batteries
), f AS (
  SELECT *, (40.0 * greatest(0.0, (0.9 - soh) / 0.35))::DOUBLE AS sf, (30.0 * least(1.0, cyc / 2000.0))::DOUBLE AS cf,
         (20.0 * st)::DOUBLE AS tf, (10.0 * least(1.0, age / 1825.0))::DOUBLE AS af
  FROM b
)
SELECT battery_id,
       CASE WHEN soh <= 0.65 OR cyc >= 1700 OR st >= 0.8 OR age >= 1460 THEN 'critical'
            WHEN soh <= 0.72 OR cyc >= 1300 OR st >= 0.6 OR age >= 1095 THEN 'high'
            WHEN soh <= 0.80 OR cyc >= 900 OR st >= 0.4 OR age >= 730 THEN 'moderate' ELSE 'low' END AS risk_level,
       rha(sf + cf + tf + af, 2) AS risk_score,
       struct_pack(soh_factor := sf, cycle_factor := cf, thermal_factor := tf, age_factor := af) AS factors
FROM f
