WITH e AS (SELECT *, timezone('UTC', "timestamp") AS t FROM clean_events)
SELECT event_id, duration_seconds <= 120 AS is_fast_swap, CAST(hour(t) AS INTEGER) AS hour_of_day,
       (hour(t) BETWEEN 7 AND 10 OR hour(t) BETWEEN 17 AND 20) AS is_peak_hour,
       CAST(isodow(t) - 1 AS INTEGER) AS day_of_week, isodow(t) - 1 < 5 AS is_weekday, isodow(t) - 1 >= 5 AS is_weekend
FROM e
