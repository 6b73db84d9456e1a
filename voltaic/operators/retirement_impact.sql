WITH ev AS (
  SELECT station_id, count(*) AS n FROM clean_events
  WHERE outcome = 'success' AND "timestamp" >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-12-31 00:00:00+00'
  GROUP BY 1
), base AS (
  SELECT s.city, count(*) AS stations, coalesce(sum(ev.n), 0) / 30.0 AS daily_swaps
  FROM clean_stations s LEFT JOIN ev USING (station_id) GROUP BY s.city
),
k AS (SELECT (SELECT coalesce(sum(daily_swaps), 0.0) FROM base) AS daily,
             (SELECT count(*) FROM clean_batteries WHERE status <> 'retired') AS fleet),
c AS (
  SELECT w.scenario_id, w.retirement_fraction AS p, CAST(trunc(k.fleet * w.retirement_fraction) AS BIGINT) AS r,
         0.85 * w.retirement_fraction AS loss, CAST(trunc(k.daily * (0.85 * w.retirement_fraction)) AS BIGINT) AS sar
  FROM what_if_scenarios w, k WHERE w.kind = 'battery_retirement'
)
SELECT scenario_id, r AS batteries_retiring, rha(loss * 100, 1) AS network_capacity_loss_pct, sar AS daily_swaps_at_risk,
       r * 45000.0 AS replacement_cost_inr, rha(sar * 365 * 30.0, 0) AS revenue_at_risk_annual_inr,
       r * 3000.0 AS second_life_salvage_inr,
       CASE WHEN p > 0.15 THEN 'HIGH' WHEN p > 0.08 THEN 'MODERATE' ELSE 'LOW' END AS risk_assessment
FROM c
