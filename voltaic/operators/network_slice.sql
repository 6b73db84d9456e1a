SELECT 'station' AS part, station_id AS member, city, CAST(NULL AS BIGINT) AS total_swaps, CAST(NULL AS BIGINT) AS successful_swaps
FROM clean_stations WHERE city IN ('Varenpur', 'Malvipet')
UNION ALL
SELECT 'day', CAST(d AS VARCHAR), NULL, count(*), count(*) FILTER (WHERE outcome = 'success')
FROM (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS d, outcome FROM swap_events) WHERE d BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' GROUP BY d
