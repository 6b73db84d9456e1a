WITH ev AS (SELECT station_id, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM clean_events WHERE outcome = 'success' AND "timestamp" >= TIMESTAMPTZ '2024-12-31 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-12-31 00:00:00+00' AND station_id IN (SELECT station_id FROM clean_stations)), daily AS (SELECT station_id, d, count(*) AS n FROM ev GROUP BY 1, 2), starts AS (SELECT station_id, min(d) AS f FROM daily GROUP BY 1), series AS (SELECT s.station_id, CAST(g.date AS DATE) AS date, CAST(coalesce(daily.n, 0) AS BIGINT) AS daily_swaps FROM starts s, LATERAL (SELECT unnest(generate_series(s.f, DATE '2025-12-30', INTERVAL 1 DAY)) AS date) g LEFT JOIN daily ON daily.station_id = s.station_id AND daily.d = CAST(g.date AS DATE))
SELECT * FROM series
