SELECT operator_id, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, count(DISTINCT vehicle_id) AS vehicles, count(*) AS swaps,
       sum(energy_delivered_kwh) AS energy_kwh, sum(coalesce(revenue_inr, 0)) AS revenue_inr
FROM clean_events LEFT JOIN (SELECT vehicle_id, operator_id FROM clean_vehicles) v USING (vehicle_id)
WHERE outcome = 'success' AND "timestamp" BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 23:59:59+00' GROUP BY 1, 2
