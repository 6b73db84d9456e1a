SELECT 'battery_risk' AS source, replacement_risk AS value, count(*) AS n FROM clean_batteries GROUP BY 2
UNION ALL SELECT 'station_status', status, count(*) FROM clean_stations GROUP BY 2
UNION ALL SELECT 'anomaly_entity', entity_type, count(*) FROM anomaly_records GROUP BY 2
