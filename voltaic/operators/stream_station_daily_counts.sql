SELECT station_id, CAST(timezone('UTC', "timestamp") AS DATE) AS swap_date, count(*) AS attempts,
       count(*) FILTER (WHERE outcome = 'success') AS successes,
       coalesce(sum(CASE WHEN outcome = 'success' THEN coalesce(revenue_inr, 0.0) ELSE 0.0 END), 0.0) AS revenue
FROM clean_events GROUP BY 1, 2
