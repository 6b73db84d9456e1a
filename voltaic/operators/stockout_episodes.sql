WITH e AS (
  SELECT *, count(*) FILTER (WHERE outcome = 'success') OVER (PARTITION BY station_id ORDER BY "timestamp", event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS k
  FROM clean_events WHERE outcome IN ('success', 'failed_inventory') AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:59:59+00'
),
f AS (SELECT station_id, k, count(*) AS refused_swaps, count(DISTINCT vehicle_id) AS vehicles FROM e WHERE outcome = 'failed_inventory' GROUP BY 1, 2),
o AS (SELECT *, row_number() OVER (PARTITION BY station_id, k ORDER BY "timestamp", event_id) AS nth FROM e WHERE outcome = 'failed_inventory')
SELECT o.station_id, o.event_id AS first_event_id, o."timestamp" AS started_at, s."timestamp" AS ended_at, refused_swaps, vehicles
FROM o JOIN f ON f.station_id = o.station_id AND f.k = o.k LEFT JOIN e s ON s.station_id = o.station_id AND s.k = o.k AND s.outcome = 'success' WHERE nth = 1
