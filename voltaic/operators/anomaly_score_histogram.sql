WITH v AS (SELECT severity, score AS x FROM anomaly_records WHERE score IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
c AS (
  SELECT severity, CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) / (hi - lo) * 20.0) + 1, 20) END AS INTEGER) AS bin,
         count(*) AS n
  FROM v, s GROUP BY 1, 2
),
g AS (SELECT sv.severity, CAST(b AS INTEGER) AS bin, lo, hi FROM s, range(1, 21) r(b), (SELECT DISTINCT severity FROM v) sv)
SELECT g.severity, g.bin, lo + (g.bin - 1) * ((hi - lo) / 20.0) AS lower, lo + g.bin * ((hi - lo) / 20.0) AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS record_count
FROM g LEFT JOIN c ON g.severity IS NOT DISTINCT FROM c.severity AND g.bin = c.bin
