WITH per AS (
  SELECT battery_out_id AS battery_id, count(*) AS total_swaps, sum(revenue_inr) AS total_revenue_inr,
         avg(energy_delivered_kwh) AS avg_energy_per_swap, max("timestamp") AS last_active_at
  FROM clean_events
  WHERE outcome = 'success' AND "timestamp" >= TIMESTAMPTZ '2025-07-04 23:59:59+00' AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:59:59+00'
  GROUP BY 1
)
SELECT p.battery_id, b.chemistry_type, b.current_health, b.cycle_count, p.total_swaps, p.total_revenue_inr,
       p.avg_energy_per_swap, p.last_active_at,
       CAST(rank() OVER (ORDER BY p.total_revenue_inr DESC NULLS FIRST) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY p.total_swaps DESC) AS INTEGER) AS swaps_rank,
       CAST(ntile(10) OVER (ORDER BY p.total_revenue_inr DESC NULLS FIRST, p.battery_id) AS INTEGER) AS revenue_decile
FROM per p JOIN clean_batteries b USING (battery_id)
