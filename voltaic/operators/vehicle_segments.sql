SELECT vehicle_id,
       CASE WHEN coalesce(avg_daily_swaps, 0) >= 5 THEN 'Very High' WHEN coalesce(avg_daily_swaps, 0) >= 3 THEN 'High'
            WHEN coalesce(avg_daily_swaps, 0) >= 1.5 THEN 'Medium' ELSE 'Low' END AS usage_segment,
       coalesce(avg_daily_swaps, 0) >= 3 AS is_high_frequency_user
FROM clean_vehicles
