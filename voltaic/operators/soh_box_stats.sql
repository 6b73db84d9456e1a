WITH b AS (SELECT chemistry_type, current_health AS v FROM clean_batteries WHERE current_health IS NOT NULL),
q AS (
  SELECT chemistry_type, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM b GROUP BY 1
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.chemistry_type, f.n, f.q1, f.median, f.q3, min(v) FILTER (WHERE v >= lo) AS lower_whisker,
       max(v) FILTER (WHERE v <= hi) AS upper_whisker, count(*) FILTER (WHERE v < lo OR v > hi) AS outliers
FROM f JOIN b USING (chemistry_type) GROUP BY f.chemistry_type, f.n, f.q1, f.median, f.q3
