WITH per AS (
  SELECT station_id, count(*) AS n, sum(revenue_inr) AS rev, avg(duration_seconds) AS dur
  FROM clean_events
  WHERE outcome = 'success'
    AND "timestamp" >= TIMESTAMPTZ '2025-12-01 23:59:59+00' AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:59:59+00'
  GROUP BY station_id
), ranked AS (
  SELECT s.station_id, s.name, s.city, s.capacity, s.inventory_count, s.status,
         CAST(coalesce(p.n, 0) AS BIGINT) AS total_swaps_30d,
         coalesce(p.rev, 0.0) AS revenue_30d,
         coalesce(p.dur, 0.0) AS avg_swap_duration,
         s.inventory_count / s.capacity AS util_rate,
         CAST(rank() OVER (ORDER BY coalesce(p.n, 0) DESC) AS INTEGER) AS demand_rank
  FROM clean_stations s LEFT JOIN per p USING (station_id)
)
SELECT * FROM ranked ORDER BY total_swaps_30d DESC, station_id LIMIT 20
