WITH d AS (
  SELECT station_id, CAST(timezone('UTC', "timestamp") AS DATE) AS swap_date,
         count(*) FILTER (WHERE outcome = 'success') AS successful_swaps, sum(revenue_inr) AS daily_revenue
  FROM clean_events
  WHERE "timestamp" >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:59:59+00'
  GROUP BY 1, 2
), j AS (
  SELECT d.*, s.name, s.city FROM d JOIN clean_stations s USING (station_id)
), w AS (
  SELECT station_id, name, city, swap_date, CAST(successful_swaps AS BIGINT) AS successful_swaps, daily_revenue,
    avg(successful_swaps) OVER (PARTITION BY station_id ORDER BY swap_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg_swaps,
    avg(successful_swaps) OVER (PARTITION BY station_id ORDER BY swap_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30d_avg_swaps,
    sum(daily_revenue) OVER (PARTITION BY station_id ORDER BY swap_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30d_revenue,
    CAST(rank() OVER (PARTITION BY swap_date ORDER BY successful_swaps DESC) AS INTEGER) AS daily_demand_rank
  FROM j
)
SELECT * FROM w WHERE swap_date = DATE '2025-12-30'
