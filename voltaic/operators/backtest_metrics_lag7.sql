WITH ev AS (SELECT station_id, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM clean_events WHERE outcome = 'success' AND "timestamp" >= TIMESTAMPTZ '2024-12-31 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-12-31 00:00:00+00' AND station_id IN (SELECT station_id FROM clean_stations)), daily AS (SELECT station_id, d, count(*) AS n FROM ev GROUP BY 1, 2), starts AS (SELECT station_id, min(d) AS f FROM daily GROUP BY 1), series AS (SELECT s.station_id, CAST(g.date AS DATE) AS date, CAST(coalesce(daily.n, 0) AS BIGINT) AS daily_swaps FROM starts s, LATERAL (SELECT unnest(generate_series(s.f, DATE '2025-12-30', INTERVAL 1 DAY)) AS date) g LEFT JOIN daily ON daily.station_id = s.station_id AND daily.d = CAST(g.date AS DATE)),
f AS (SELECT station_id, date, daily_swaps, lag(daily_swaps, 7) OVER (PARTITION BY station_id ORDER BY date) AS lag_7,
             row_number() OVER (PARTITION BY station_id ORDER BY date) AS idx FROM series),
r AS (SELECT *, idx - 31 AS i, count(*) OVER (PARTITION BY station_id) AS n FROM f WHERE idx > 30),
k AS (SELECT *, n // 6 AS s FROM r),
t AS (SELECT k.*, j AS fold FROM k, range(0, 5) t(j) WHERE s > 0 AND i >= n - (5 - j) * s AND i < n - (5 - j) * s + s),
pf AS (
  SELECT station_id, fold, avg(abs(daily_swaps - lag_7)) AS mae, sqrt(avg((daily_swaps - lag_7) * (daily_swaps - lag_7))) AS rmse,
         avg(abs(daily_swaps - lag_7) / greatest(daily_swaps, 1)) * 100 AS mape
  FROM t GROUP BY 1, 2
)
SELECT station_id, CAST(count(*) AS INTEGER) AS folds, rha(avg(mae), 3) AS mae, rha(avg(rmse), 3) AS rmse, rha(avg(mape), 3) AS mape
FROM pf GROUP BY 1
