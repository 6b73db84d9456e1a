WITH b AS (
  SELECT battery_id, cycle_count, date_diff('day', manufacturing_date, DATE '2025-12-31') AS age, coalesce(avg_temperature, 25.0) AS temp,
         coalesce(thermal_stress_score, 0.0) AS st,
         CASE chemistry_type WHEN 'NMC' THEN 5e-5 WHEN 'LTO' THEN 1.5e-5 WHEN 'LMFP' THEN 4e-5 ELSE 3.5e-5 END AS c,
         CASE chemistry_type WHEN 'LTO' THEN 8e-5 ELSE 1e-4 END AS k,
         CASE chemistry_type WHEN 'NMC' THEN 1.2 WHEN 'LTO' THEN 0.6 WHEN 'LMFP' THEN 0.9 ELSE 0.8 END::DOUBLE AS t
  FROM clean_batteries
), a AS (SELECT *, exp(t * (temp - 25.0) / 300.0) AS acc FROM b)
SELECT battery_id, least(greatest(1 - c * cycle_count * acc - k * age * acc - 0.05 * st, 0.5), 1.0)::DOUBLE AS modelled_soh FROM a
