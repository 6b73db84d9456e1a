WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS _k FROM swap_events) s
  WHERE event_id IS NOT NULL AND station_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND duration_seconds > 0 AND energy_delivered_kwh >= 0 AND (isfinite(energy_delivered_kwh) OR isinf(energy_delivered_kwh))
    AND coalesce(battery_in_id <> battery_out_id, true)
),
known AS (
  SELECT t.closed, v.*, row_number() OVER (PARTITION BY t.closed, event_id ORDER BY created_at DESC, _k) AS _rn
  FROM v JOIN (VALUES (true, TIMESTAMPTZ '2025-12-01 00:00:00+00'), (false, TIMESTAMPTZ '2025-12-31 23:59:59+00')) t(closed, moment)
    ON v.created_at <= t.moment
),
d AS (
  SELECT station_id, CAST("timestamp" AS DATE) AS swap_date,
         count(*) FILTER (WHERE closed) AS old_attempts, count(*) FILTER (WHERE NOT closed) AS new_attempts,
         count(*) FILTER (WHERE closed AND outcome = 'success') AS old_successes,
         count(*) FILTER (WHERE NOT closed AND outcome = 'success') AS new_successes,
         rha(coalesce(sum(revenue_inr) FILTER (WHERE closed AND isfinite(revenue_inr)), 0), 2) AS old_revenue,
         rha(coalesce(sum(revenue_inr) FILTER (WHERE NOT closed AND isfinite(revenue_inr)), 0), 2) AS new_revenue
  FROM known WHERE _rn = 1 AND "timestamp" < TIMESTAMPTZ '2025-12-01 00:00:00+00' GROUP BY 1, 2
)
SELECT * FROM d WHERE old_attempts <> new_attempts OR old_successes <> new_successes OR old_revenue <> new_revenue
