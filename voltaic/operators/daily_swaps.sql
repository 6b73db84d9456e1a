SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS total_swaps, count(*) FILTER (WHERE outcome = 'success') AS successful_swaps, coalesce(sum(revenue_inr), 0.0) AS revenue_inr FROM swap_events WHERE "timestamp" IS NOT NULL GROUP BY 1
