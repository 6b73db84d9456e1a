WITH d AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS total_swaps, count(*) FILTER (WHERE outcome = 'success') AS successful_swaps, coalesce(sum(revenue_inr), 0.0) AS revenue_inr FROM swap_events WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT date, total_swaps,
       CASE WHEN count(*) OVER w = 7 THEN avg(total_swaps) OVER w END AS moving_avg
FROM d WHERE date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'
WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY date
