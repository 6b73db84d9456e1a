WITH e AS (SELECT * FROM clean_events WHERE outcome = 'success' AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:59:59+00'),
named AS (
  SELECT battery_out_id AS b, event_id, "timestamp" AS t, station_id AS s, false AS back FROM e
  UNION ALL SELECT battery_in_id, event_id, "timestamp", station_id, true FROM e WHERE battery_in_id IS NOT NULL
),
n AS (SELECT *, lead({'s': s, 'back': back}) OVER (PARTITION BY b ORDER BY t, event_id) AS x FROM named),
p AS (
  SELECT s AS a, x.s AS z, count(*) AS trips, count(DISTINCT b) AS packs FROM n WHERE NOT back AND x.back AND s <> x.s GROUP BY 1, 2
)
SELECT p.a AS from_station_id, p.z AS to_station_id, p.trips, p.packs, p.trips - coalesce(q.trips, 0) AS net_trips
FROM p LEFT JOIN p q ON q.a = p.z AND q.z = p.a
