WITH s AS (
  SELECT battery_out_id AS battery_id, count(*) AS n, sum(coalesce(revenue_inr, 0)) AS r FROM clean_events
  WHERE outcome = 'success' AND "timestamp" BETWEEN TIMESTAMPTZ '2025-10-02 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 23:59:59+00' GROUP BY 1
)
SELECT chemistry_type, CAST(date_trunc('quarter', manufacturing_date) AS DATE) AS manufacture_quarter, count(*) AS cohort_size,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total_swaps, coalesce(sum(r), 0.0) AS revenue_inr, coalesce(sum(r), 0.0) / count(*) AS revenue_per_battery
FROM clean_batteries LEFT JOIN s USING (battery_id) GROUP BY 1, 2
