WITH g AS (
  SELECT station_id, CAST(dayofweek(timezone('UTC', "timestamp")) AS INTEGER) AS day_of_week,
         CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour_of_day, count(*) AS avg_swaps,
         avg(revenue_inr) AS avg_revenue_per_swap, avg(duration_seconds) AS avg_duration_s,
         count(*) FILTER (WHERE outcome = 'success') / count(*) AS success_rate
  FROM clean_events
  WHERE "timestamp" >= TIMESTAMPTZ '2025-10-02 23:59:59+00' AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:59:59+00'
  GROUP BY 1, 2, 3
)
SELECT s.city, g.* FROM g JOIN clean_stations s USING (station_id)
