SELECT station_id, u AS utilization_rate,
       CASE WHEN u > 0 AND u <= 0.3 THEN 'underutilized' WHEN u > 0.3 AND u <= 0.7 THEN 'normal'
            WHEN u > 0.7 AND u <= 0.9 THEN 'high' WHEN u > 0.9 AND u <= 1.01 THEN 'overloaded' END AS utilization_tier,
       capacity - inventory_count AS available_capacity
FROM (SELECT *, inventory_count / greatest(capacity, 1) AS u FROM clean_stations) s
