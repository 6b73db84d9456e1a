WITH d AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS total_swaps, count(*) FILTER (WHERE outcome = 'success') AS successful_swaps, coalesce(sum(revenue_inr), 0.0) AS revenue_inr FROM swap_events WHERE "timestamp" IS NOT NULL GROUP BY 1),
e AS (
  SELECT CAST(coalesce(sum(total_swaps) FILTER (WHERE date = DATE '2025-12-31'), 0) AS BIGINT) AS t,
         CAST(coalesce(sum(total_swaps) FILTER (WHERE date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'), 0) AS BIGINT) AS r,
         sum(successful_swaps) FILTER (WHERE date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31') AS s
  FROM d
), b AS (
  SELECT count(*) FILTER (WHERE status = 'active') AS ab, count(*) FILTER (WHERE replacement_risk = 'critical') AS cb,
         rha(avg(current_health), 3) AS soh
  FROM clean_batteries
), st AS (
  SELECT count(*) FILTER (WHERE status = 'operational') AS os, count(*) FILTER (WHERE status = 'offline') AS ofs,
         rha(avg(rha(inventory_count / greatest(capacity, 1), 4)) * 100, 1) AS up
  FROM clean_stations
)
SELECT t AS total_swaps_today, 30.2::DOUBLE * t AS revenue_today_est, 30.0::DOUBLE * (30.2::DOUBLE * t) AS revenue_month_est,
       r AS swaps_in_range, ab AS active_batteries, cb AS critical_batteries, soh AS avg_soh, os AS active_stations,
       ofs AS offline_stations, up AS utilization_pct,
       CASE WHEN r > 0 THEN rha(s * 100.0 / r, 1) END AS success_rate_pct
FROM e, b, st
