WITH ev AS (SELECT station_id, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM clean_events WHERE outcome = 'success' AND "timestamp" >= TIMESTAMPTZ '2024-12-31 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-12-31 00:00:00+00' AND station_id IN (SELECT station_id FROM clean_stations)), daily AS (SELECT station_id, d, count(*) AS n FROM ev GROUP BY 1, 2), starts AS (SELECT station_id, min(d) AS f FROM daily GROUP BY 1), series AS (SELECT s.station_id, CAST(g.date AS DATE) AS date, CAST(coalesce(daily.n, 0) AS BIGINT) AS daily_swaps FROM starts s, LATERAL (SELECT unnest(generate_series(s.f, DATE '2025-12-30', INTERVAL 1 DAY)) AS date) g LEFT JOIN daily ON daily.station_id = s.station_id AND daily.d = CAST(g.date AS DATE)),
f AS (SELECT station_id, date, daily_swaps, lag(daily_swaps, 1) OVER w AS lag_1, lag(daily_swaps, 7) OVER w AS lag_7, lag(daily_swaps, 14) OVER w AS lag_14, lag(daily_swaps, 21) OVER w AS lag_21, lag(daily_swaps, 28) OVER w AS lag_28, avg(daily_swaps) OVER w7 AS roll_mean_7, stddev_samp(daily_swaps) OVER w7 AS roll_std_7, max(daily_swaps) OVER w7 AS roll_max_7, avg(daily_swaps) OVER w14 AS roll_mean_14, stddev_samp(daily_swaps) OVER w14 AS roll_std_14, max(daily_swaps) OVER w14 AS roll_max_14, avg(daily_swaps) OVER w30 AS roll_mean_30, stddev_samp(daily_swaps) OVER w30 AS roll_std_30, max(daily_swaps) OVER w30 AS roll_max_30, row_number() OVER w AS idx FROM series WINDOW w AS (PARTITION BY station_id ORDER BY date), w7 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), w14 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), w30 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT station_id, date, lag_1, lag_7, lag_14, lag_21, lag_28, roll_mean_7, roll_std_7, roll_max_7, roll_mean_14,
       roll_std_14, roll_max_14, roll_mean_30, roll_std_30, roll_max_30
FROM f WHERE idx > 30
