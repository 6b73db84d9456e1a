SELECT station_id, rha(inventory_count / greatest(capacity, 1), 4) AS utilization_rate,
       50.0::DOUBLE AS daily_swaps_7d_avg, 50.0::DOUBLE * 7 * 30 AS revenue_7d_inr
FROM clean_stations
