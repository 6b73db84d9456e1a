WITH s AS (
  SELECT station_id, capacity, inventory_count, status,
         CASE WHEN capacity <= 0 THEN 0.0::DOUBLE ELSE rha(inventory_count / capacity, 4) END AS r
  FROM first_stations
)
SELECT station_id, r AS utilization_rate,
       CASE WHEN r < 0.3 THEN 'underutilized' WHEN r <= 0.7 THEN 'normal' WHEN r <= 0.9 THEN 'high' ELSE 'overloaded' END AS utilization_level,
       greatest(capacity - inventory_count, 0) AS available_capacity,
       status = 'operational' AND inventory_count > 0 AS can_fulfill_swap
FROM s
