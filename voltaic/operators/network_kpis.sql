WITH ev AS (
  SELECT "timestamp" AS ts, CAST(timezone('UTC', "timestamp") AS DATE) AS d, revenue_inr
  FROM clean_events
  WHERE outcome = 'success' AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:59:59+00'
), e AS (
  SELECT count(*) FILTER (WHERE d = DATE '2025-12-31') AS today,
         count(*) FILTER (WHERE d = DATE '2025-12-30') AS yest,
         count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2025-12-24 23:59:59+00') AS week,
         count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2025-12-01 23:59:59+00') AS month,
         coalesce(sum(revenue_inr) FILTER (WHERE d = DATE '2025-12-31'), 0.0) AS rev_today,
         coalesce(sum(revenue_inr) FILTER (WHERE ts >= TIMESTAMPTZ '2025-12-01 23:59:59+00'), 0.0) AS rev_month
  FROM ev
), b AS (
  SELECT count(*) FILTER (WHERE status = 'active') AS active_batteries,
         count(*) FILTER (WHERE status IN ('active', 'charging')) AS batteries_in_service,
         count(*) FILTER (WHERE replacement_risk = 'critical') AS critical_batteries,
         coalesce(rha(avg(current_health) FILTER (WHERE status = 'active'), 4), 0.85) AS avg_soh_network
  FROM clean_batteries
), s AS (
  SELECT count(*) FILTER (WHERE status = 'operational') AS active_stations,
         count(*) FILTER (WHERE status = 'offline') AS offline_stations,
         CAST(coalesce(sum(inventory_count), 0) AS BIGINT) AS total_inventory,
         coalesce(rha(avg(inventory_count / capacity), 4), 0.0) AS network_utilization_rate
  FROM clean_stations
)
SELECT CAST(today AS BIGINT) AS total_swaps_today, CAST(week AS BIGINT) AS total_swaps_week,
       CAST(month AS BIGINT) AS total_swaps_month,
       rev_today AS estimated_revenue_today_inr, rev_month AS estimated_revenue_month_inr,
       CASE WHEN yest = 0 THEN 0.0 ELSE rha((today - yest) / yest * 100, 2) END AS swaps_change_vs_yesterday_pct,
       CAST(active_batteries AS BIGINT) AS active_batteries, CAST(batteries_in_service AS BIGINT) AS batteries_in_service,
       CAST(critical_batteries AS BIGINT) AS critical_batteries, avg_soh_network,
       CAST(active_stations AS BIGINT) AS active_stations, CAST(offline_stations AS BIGINT) AS offline_stations,
       total_inventory, network_utilization_rate
FROM e, b, s
