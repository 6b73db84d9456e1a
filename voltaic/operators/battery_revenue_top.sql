WITH per AS (
  SELECT battery_out_id AS battery_id, count(*) AS total_swaps, sum(revenue_inr) AS revenue
  FROM clean_events
  WHERE outcome = 'success' AND "timestamp" >= TIMESTAMPTZ '2025-10-02 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:59:59+00'
  GROUP BY 1
), j AS (
  SELECT p.*, b.chemistry_type, b.current_health, b.cycle_count, b.replacement_risk
  FROM per p JOIN clean_batteries b USING (battery_id)
), r AS (
  SELECT *, sum(revenue) OVER () AS total,
         rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS revenue_rank,
         ntile(5) OVER (ORDER BY revenue DESC NULLS FIRST, battery_id) AS revenue_quintile
  FROM j
)
SELECT battery_id, chemistry_type, rha(current_health * 100, 1) AS soh_pct, cycle_count, replacement_risk,
       CAST(total_swaps AS BIGINT) AS total_swaps, rha(revenue, 0) AS revenue_inr,
       rha(revenue * 100 / total, 3) AS revenue_share_pct, CAST(revenue_rank AS INTEGER) AS revenue_rank,
       CAST(revenue_quintile AS INTEGER) AS revenue_quintile
FROM r ORDER BY revenue_rank, battery_id LIMIT 50
