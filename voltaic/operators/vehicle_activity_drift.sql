WITH o AS (SELECT vehicle_id, count(*) AS n FROM clean_events WHERE outcome = 'success' AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:59:59+00' GROUP BY 1),
v AS (
  SELECT v.*, coalesce(n, 0) AS observed_swaps,
         rha(coalesce(n, 0) / coalesce(greatest(1, DATE '2025-12-31' - CAST(timezone('UTC', created_at) AS DATE)), 1), 2) AS observed_daily
  FROM clean_vehicles v LEFT JOIN o USING (vehicle_id)
),
d AS (SELECT *, observed_swaps - coalesce(total_swaps, 0) AS total_drift, rha(observed_daily - coalesce(avg_daily_swaps, 0), 2) AS daily_drift FROM v)
SELECT vehicle_id, total_swaps, observed_swaps, total_drift, avg_daily_swaps, observed_daily, daily_drift FROM d WHERE total_drift <> 0 OR daily_drift <> 0
