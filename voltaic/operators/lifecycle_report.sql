WITH b0 AS (
  SELECT battery_id, coalesce(date_diff('day', manufacturing_date, DATE '2025-12-31'), 365) AS age, coalesce(cycle_count, 0) AS cyc,
         coalesce(current_health, 0.85) AS soh, coalesce(nominal_capacity_kwh, 2.0) AS kwh,
         coalesce(avg_temperature, 28.0) AS tavg, coalesce(peak_temperature, 38.0) AS tpk, thermal_stress_score AS st0
  FROM clean_batteries
), b AS (
  SELECT *, CASE WHEN st0 IS NULL OR st0 = 0 THEN least(greatest(0.5 * greatest(0.0, (tavg - 20.0) / 35.0)
            + 0.3 * greatest(0.0, (tpk - 35.0) / 25.0) + 0.2 * least(1.0, cyc / 2000.0), 0.0), 1.0) ELSE st0 END::DOUBLE AS st
  FROM b0
), f AS (
  SELECT *, 40.0 * greatest(0.0, (0.9 - soh) / 0.35) + 30.0 * least(1.0, cyc / 2000.0) + 20.0 * st
            + 10.0 * least(1.0, age / 1825.0) AS rs,
         CASE WHEN soh <= 0.65 OR cyc >= 1700 OR st >= 0.8 OR age >= 1460 THEN 'critical'
              WHEN soh <= 0.72 OR cyc >= 1300 OR st >= 0.6 OR age >= 1095 THEN 'high'
              WHEN soh <= 0.80 OR cyc >= 900 OR st >= 0.4 OR age >= 730 THEN 'moderate' ELSE 'low' END AS rl,
         rha(kwh * soh, 3) AS ek, rha((1 - soh) / greatest(cyc, 1) * 100, 4) AS dr
  FROM b
), g AS (
  SELECT *, CAST(trunc(greatest(0.0, soh - 0.6) / greatest(dr / 100, 1e-6)) AS BIGINT) AS rc FROM f
), h AS (
  SELECT *, CASE WHEN rc > 0 AND cyc > 0 THEN CAST(trunc(rc * age / cyc) AS BIGINT) END AS ud, rha(cyc * ek, 1) AS lk FROM g
), a AS (
  SELECT *, list_filter([CASE WHEN rl = 'critical' THEN 'replace_now' END, CASE WHEN soh < 0.7 THEN 'soh_below_70' END,
                         CASE WHEN st > 0.65 THEN 'thermal_above_065' END, CASE WHEN tpk > 50 THEN 'peak_above_50' END,
                         CASE WHEN cyc > 1500 THEN 'cycles_above_1500' END, CASE WHEN age > 1460 THEN 'age_above_1460' END],
                        lambda x: x IS NOT NULL) AS adv
  FROM h
)
SELECT battery_id, rl AS risk_level, rha(rs, 2) AS risk_score,
       CASE WHEN soh >= 0.9 THEN 'Excellent' WHEN soh >= 0.8 THEN 'Good' WHEN soh >= 0.7 THEN 'Fair' WHEN soh >= 0.6 THEN 'Degraded' ELSE 'End-of-Life' END AS soh_category,
       ek AS effective_kwh, dr AS degradation_rate, rc AS remaining_cycles, ud AS urgency_days,
       CASE WHEN ud <= date_diff('day', DATE '2025-12-31', DATE '9999-12-31') THEN DATE '2025-12-31' + CAST(ud AS INTEGER) END AS replacement_date,
       lk AS lifetime_kwh, rha(14.5 * lk, 2) AS lifetime_revenue, st AS thermal_stress,
       CASE WHEN st > 0.7 THEN 'Severe' WHEN st > 0.5 THEN 'High' WHEN st > 0.3 THEN 'Moderate' ELSE 'Low' END AS thermal_level,
       CASE WHEN len(adv) = 0 THEN ['healthy'] ELSE adv END AS advice
FROM a
