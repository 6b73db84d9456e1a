WITH r AS (SELECT * FROM battery_readings WHERE soh IS NOT NULL AND (isfinite(soh) OR isinf(soh))),
ends AS (
  SELECT b.chemistry_type, b.battery_id, min(cycle_count_r) FILTER (WHERE soh < 0.7) AS fell, max(cycle_count_r) AS last
  FROM clean_batteries b JOIN (SELECT battery_id, soh, cycle_count AS cycle_count_r FROM r) r ON r.battery_id = b.battery_id GROUP BY 1, 2
),
falls AS (SELECT chemistry_type, fell AS cycle_count, count(*) AS fallen FROM ends WHERE fell IS NOT NULL GROUP BY 1, 2),
steps AS (
  SELECT f.chemistry_type, f.cycle_count, count(*) AS at_risk, any_value(f.fallen) AS fallen
  FROM falls f JOIN ends e ON e.chemistry_type = f.chemistry_type AND coalesce(e.fell, e.last) >= f.cycle_count GROUP BY 1, 2
)
SELECT *, product(1 - fallen / at_risk) OVER (PARTITION BY chemistry_type ORDER BY cycle_count) AS survival FROM steps
