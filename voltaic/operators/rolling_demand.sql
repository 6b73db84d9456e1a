WITH d AS (
  SELECT station_id, CAST(timezone('UTC', "timestamp") AS DATE) AS swap_date, count(*) AS daily_swaps
  FROM clean_events
  WHERE outcome = 'success' AND "timestamp" >= TIMESTAMPTZ '2025-11-01 23:59:59+00' AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:59:59+00'
  GROUP BY 1, 2
)
SELECT swap_date, station_id, CAST(daily_swaps AS BIGINT) AS daily_swaps,
  avg(daily_swaps) OVER (PARTITION BY station_id ORDER BY swap_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg,
  avg(daily_swaps) OVER (PARTITION BY station_id ORDER BY swap_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30d_avg
FROM d ORDER BY swap_date DESC, station_id
