SELECT event_id, coalesce(CAST(duration_seconds AS DOUBLE), 0.0) AS duration_seconds,
       coalesce(energy_delivered_kwh, 0.0) AS energy_delivered_kwh, coalesce(revenue_inr, 0.0) AS revenue_inr,
       coalesce(soh_at_swap, 0.0) AS soh_at_swap, CAST(hour(timezone('UTC', "timestamp")) AS DOUBLE) AS hour,
       CASE WHEN hour(timezone('UTC', "timestamp")) BETWEEN 7 AND 10 OR hour(timezone('UTC', "timestamp")) BETWEEN 17 AND 20
            THEN 1.0 ELSE 0.0 END::DOUBLE AS is_peak_hour
FROM clean_events
