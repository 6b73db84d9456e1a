WITH e AS (SELECT * FROM clean_events WHERE outcome = 'success' AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:59:59+00'),
named AS (
  SELECT battery_out_id AS b, event_id, "timestamp" AS t, vehicle_id, false AS back FROM e
  UNION ALL SELECT battery_in_id, event_id, "timestamp", vehicle_id, true FROM e WHERE battery_in_id IS NOT NULL
),
n AS (
  SELECT e.event_id, min({'t': named.t, 'id': named.event_id, 'v': named.vehicle_id, 'back': named.back}) AS x
  FROM e JOIN named ON named.b = e.battery_out_id AND (named.t, named.event_id) > (e."timestamp", e.event_id) GROUP BY 1
)
SELECT e.event_id, battery_out_id AS battery_id, vehicle_id, "timestamp" AS taken_at,
       CASE WHEN x IS NULL THEN 'open' WHEN x.back THEN 'returned' ELSE 'unrecorded_return' END AS status,
       CASE WHEN x.back THEN x.id END AS return_event_id, CASE WHEN x.back THEN x.t END AS returned_at,
       CASE WHEN x.back THEN x.v END AS returned_by
FROM e LEFT JOIN n ON n.event_id = e.event_id
