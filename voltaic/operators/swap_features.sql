WITH e AS (SELECT *, timezone('UTC', "timestamp") AS t FROM clean_events)
SELECT event_id, CAST(hour(t) AS INTEGER) AS hour, CAST(isodow(t) - 1 AS INTEGER) AS day_of_week,
       CAST(month(t) AS INTEGER) AS month, CAST(quarter(t) AS INTEGER) AS quarter, CAST(weekofyear(t) AS INTEGER) AS week,
       CAST(t AS DATE) AS swap_date, isodow(t) - 1 >= 5 AS is_weekend,
       (hour(t) BETWEEN 7 AND 10 OR hour(t) BETWEEN 17 AND 20) AS is_peak_hour,
       revenue_inr / greatest(energy_delivered_kwh, 0.01) AS revenue_per_kwh,
       count(*) OVER (PARTITION BY station_id, CAST(t AS DATE)) AS station_daily_swaps
FROM e
