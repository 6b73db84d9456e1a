WITH RECURSIVE r AS (SELECT DISTINCT ON (reading_id) * FROM battery_readings WHERE soh IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY battery_id ORDER BY reading_at, reading_id) AS k FROM r),
s AS (
  SELECT battery_id, k, soh, cycle_count, reading_at, CAST(0 AS DOUBLE) AS level FROM o WHERE k = 1
  UNION ALL
  SELECT o.battery_id, o.k, o.soh, o.cycle_count, o.reading_at,
         greatest(0, s.level + s.soh - o.soh - (1 - o.soh) / greatest(o.cycle_count, 1) * greatest(o.cycle_count - s.cycle_count, 0) - 0.005)
  FROM s JOIN o ON o.battery_id = s.battery_id AND o.k = s.k + 1
)
SELECT battery_id, count(*) AS readings, max(rha(level, 6)) AS peak, max(rha(level, 6)) > 0.02 AS alert,
       min(reading_at) FILTER (WHERE rha(level, 6) > 0.02) AS alert_at
FROM s GROUP BY 1
