WITH ev AS (SELECT station_id, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM clean_events WHERE outcome = 'success' AND "timestamp" >= TIMESTAMPTZ '2024-12-31 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-12-31 00:00:00+00' AND station_id IN (SELECT station_id FROM clean_stations)), daily AS (SELECT station_id, d, count(*) AS n FROM ev GROUP BY 1, 2), starts AS (SELECT station_id, min(d) AS f FROM daily GROUP BY 1), series AS (SELECT s.station_id, CAST(g.date AS DATE) AS date, CAST(coalesce(daily.n, 0) AS BIGINT) AS daily_swaps FROM starts s, LATERAL (SELECT unnest(generate_series(s.f, DATE '2025-12-30', INTERVAL 1 DAY)) AS date) g LEFT JOIN daily ON daily.station_id = s.station_id AND daily.d = CAST(g.date AS DATE))
SELECT station_id, date, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(day(date) AS INTEGER) AS day_of_month,
       CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       CASE WHEN isodow(date) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend, CASE WHEN day(date) = 1 THEN 1 ELSE 0 END AS is_month_start,
       CASE WHEN date = last_day(date) THEN 1 ELSE 0 END AS is_month_end,
       CASE WHEN month(date) IN (1, 8, 10, 11) THEN 1 ELSE 0 END AS near_holiday,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos,
       sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
       1 + 0.2 * sin(pi() * (month(date) - 1) / 6) AS seasonal_index
FROM series
