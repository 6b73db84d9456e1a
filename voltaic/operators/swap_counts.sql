WITH p AS (
  SELECT station_id, CAST(timezone('UTC', "timestamp") AS DATE) AS swap_date, count(*) AS swaps FROM clean_events
  WHERE "timestamp" >= TIMESTAMPTZ '2025-12-02 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:59:59+00' GROUP BY 1, 2
)
SELECT * FROM p UNION ALL SELECT NULL, NULL, CAST(sum(swaps) AS BIGINT) FROM p
