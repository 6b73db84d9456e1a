WITH r AS (
  SELECT * FROM clean_events WHERE outcome IN ('failed_inventory', 'failed_station_offline', 'failed_battery_health')
    AND "timestamp" <= TIMESTAMPTZ '2025-12-30 23:59:59+00'
),
f AS (
  SELECT r.event_id, min({'t': s."timestamp", 'id': s.event_id, 'station': s.station_id}) AS x
  FROM r JOIN clean_events s ON s.vehicle_id = r.vehicle_id AND s.outcome = 'success'
    AND (s."timestamp", s.event_id) > (r."timestamp", r.event_id) AND s."timestamp" <= r."timestamp" + INTERVAL 24 HOUR
  GROUP BY 1
)
SELECT r.station_id, r.outcome, count(*) AS refused, count(*) FILTER (WHERE x.station = r.station_id) AS served_here,
       count(*) FILTER (WHERE x.station <> r.station_id) AS served_elsewhere, count(*) FILTER (WHERE x IS NULL) AS lost
FROM r LEFT JOIN f ON f.event_id = r.event_id GROUP BY 1, 2
