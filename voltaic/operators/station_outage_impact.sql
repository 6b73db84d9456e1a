WITH dd AS (SELECT station_id, CAST(timezone('UTC', "timestamp") AS DATE) AS d, count(*) AS n FROM clean_events WHERE outcome = 'success' GROUP BY 1, 2),
s AS (SELECT station_id, CASE WHEN last_outage_at <= TIMESTAMPTZ '2025-12-31 23:59:59+00' THEN CAST(timezone('UTC', last_outage_at) AS DATE) END AS o FROM clean_stations),
c AS (SELECT station_id, o, CAST(o + CAST(k AS INT) AS DATE) AS d FROM s, range(0, 7) r(k) WHERE o + CAST(k AS INT) <= DATE '2025-12-30'),
x AS (
  SELECT station_id, (SELECT coalesce(sum(n), 0) FROM dd WHERE dd.station_id = c.station_id AND dd.d = c.d) AS seen,
         (SELECT coalesce(sum(n), 0) / 4.0 FROM dd WHERE dd.station_id = c.station_id AND dd.d IN (c.d - 7, c.d - 14, c.d - 21, c.d - 28)) AS expected
  FROM c
),
t AS (SELECT station_id, count(*) AS days, sum(seen) AS seen, sum(expected) AS expected FROM x GROUP BY 1)
SELECT s.station_id, o AS outage_date, CASE WHEN o IS NOT NULL THEN CAST(coalesce(days, 0) AS INT) END AS days,
       CASE WHEN o IS NOT NULL THEN CAST(coalesce(seen, 0) AS BIGINT) END AS observed_swaps,
       CASE WHEN o IS NOT NULL THEN coalesce(expected, 0.0) END AS expected_swaps,
       CASE WHEN o IS NOT NULL THEN greatest(0.0, coalesce(expected, 0) - coalesce(seen, 0)) END AS lost_swaps
FROM s LEFT JOIN t USING (station_id)
