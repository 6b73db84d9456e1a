SELECT recommended_at, priority, count(*) AS transfers, avg(CAST(status = 'completed' AS INT)) AS completed_share,
       avg(CAST(status = 'cancelled' AS INT)) AS cancelled_share, avg(CAST(status = 'pending' AS INT)) AS pending_share,
       avg(CAST(status = 'in_progress' AS INT)) AS in_progress_share,
       avg((epoch_us(executed_at) - epoch_us(recommended_at)) / 3.6e9) FILTER (WHERE status = 'completed') AS mean_hours_to_execution
FROM inventory_transfers GROUP BY 1, 2
