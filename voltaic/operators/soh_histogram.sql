WITH v AS (SELECT current_health AS x FROM clean_batteries WHERE current_health IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
c AS (
  SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) / (hi - lo) * 40.0) + 1, 40) END AS INTEGER) AS bin, count(*) AS n
  FROM v, s GROUP BY 1
),
g AS (SELECT CAST(b AS INTEGER) AS bin, lo, hi FROM s, range(1, 41) r(b))
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 40.0) AS lower, lo + g.bin * ((hi - lo) / 40.0) AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS battery_count
FROM g LEFT JOIN c USING (bin) ORDER BY bin
