WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY updated_at DESC, _k) AS _rn
    FROM (SELECT *, row_number() OVER () AS _k FROM stations) s
    WHERE station_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND capacity > 0
      AND inventory_count BETWEEN 0 AND capacity AND updated_at <= TIMESTAMPTZ '2025-12-31 23:59:59+00') t
  WHERE _rn = 1
)
SELECT c.station_id, n.name, n.city, n.state, n.latitude, n.longitude, n.capacity, n.inventory_count, n.charging_slots, n.status,
       n.operator_name, n.pincode, c.created_at, TIMESTAMPTZ '2025-12-31 23:59:59+00' AS updated_at, n.last_outage_at
FROM clean_stations c JOIN latest n ON n.station_id = c.station_id AND n.updated_at > c.updated_at
UNION ALL
SELECT c.* FROM clean_stations c
WHERE NOT EXISTS (SELECT 1 FROM latest n WHERE n.station_id = c.station_id AND n.updated_at > c.updated_at)
