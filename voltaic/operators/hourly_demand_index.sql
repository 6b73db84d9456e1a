WITH p AS (
  SELECT station_id, CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour, count(*) AS swaps
  FROM clean_events GROUP BY 1, 2
)
SELECT station_id, hour, swaps, rha(24.0 * swaps / sum(swaps) OVER (PARTITION BY station_id), 3) AS relative_demand FROM p
UNION ALL
SELECT NULL, hour, CAST(sum(swaps) AS BIGINT), rha(24.0 * sum(swaps) / sum(sum(swaps)) OVER (), 3) FROM p GROUP BY hour
