SELECT table_name, rule, column_name, CAST(n AS BIGINT) AS n FROM (
SELECT 'stations' AS table_name, 'not_null' AS rule, 'station_id' AS column_name, count(*) FILTER (WHERE "station_id" IS NULL) AS n FROM stations
UNION ALL
SELECT 'stations' AS table_name, 'not_null' AS rule, 'name' AS column_name, count(*) FILTER (WHERE "name" IS NULL) AS n FROM stations
UNION ALL
SELECT 'stations' AS table_name, 'not_null' AS rule, 'city' AS column_name, count(*) FILTER (WHERE "city" IS NULL) AS n FROM stations
UNION ALL
SELECT 'stations' AS table_name, 'not_null' AS rule, 'state' AS column_name, count(*) FILTER (WHERE "state" IS NULL) AS n FROM stations
UNION ALL
SELECT 'stations' AS table_name, 'not_null' AS rule, 'latitude' AS column_name, count(*) FILTER (WHERE "latitude" IS NULL) AS n FROM stations
UNION ALL
SELECT 'stations' AS table_name, 'not_null' AS rule, 'longitude' AS column_name, count(*) FILTER (WHERE "longitude" IS NULL) AS n FROM stations
UNION ALL
SELECT 'stations' AS table_name, 'not_null' AS rule, 'capacity' AS column_name, count(*) FILTER (WHERE "capacity" IS NULL) AS n FROM stations
UNION ALL
SELECT 'stations' AS table_name, 'not_null' AS rule, 'inventory_count' AS column_name, count(*) FILTER (WHERE "inventory_count" IS NULL) AS n FROM stations
UNION ALL
SELECT 'stations' AS table_name, 'not_null' AS rule, 'charging_slots' AS column_name, count(*) FILTER (WHERE "charging_slots" IS NULL) AS n FROM stations
UNION ALL
SELECT 'stations' AS table_name, 'not_null' AS rule, 'status' AS column_name, count(*) FILTER (WHERE "status" IS NULL) AS n FROM stations
UNION ALL
SELECT 'stations' AS table_name, 'not_null' AS rule, 'operator_name' AS column_name, count(*) FILTER (WHERE "operator_name" IS NULL) AS n FROM stations
UNION ALL
SELECT 'stations' AS table_name, 'not_null' AS rule, 'pincode' AS column_name, count(*) FILTER (WHERE "pincode" IS NULL) AS n FROM stations
UNION ALL
SELECT 'stations' AS table_name, 'not_null' AS rule, 'created_at' AS column_name, count(*) FILTER (WHERE "created_at" IS NULL) AS n FROM stations
UNION ALL
SELECT 'stations' AS table_name, 'not_null' AS rule, 'updated_at' AS column_name, count(*) FILTER (WHERE "updated_at" IS NULL) AS n FROM stations
UNION ALL
SELECT 'stations', 'check', 'capacity', count(*) FILTER (WHERE capacity IS NOT NULL AND NOT (capacity > 0)) FROM stations
UNION ALL
SELECT 'stations', 'check', 'inventory_count', count(*) FILTER (WHERE inventory_count IS NOT NULL AND NOT (inventory_count >= 0)) FROM stations
UNION ALL
SELECT 'stations', 'check_le_capacity', 'inventory_count', count(*) FILTER (WHERE inventory_count IS NOT NULL AND capacity IS NOT NULL AND NOT (inventory_count <= capacity)) FROM stations
UNION ALL
SELECT 'stations', 'enum', 'status', count(*) FILTER (WHERE "status" IS NOT NULL AND "status" NOT IN ('operational', 'degraded', 'offline', 'maintenance')) FROM stations
UNION ALL
SELECT 'stations', 'primary_key', 'station_id', count(*) - count(DISTINCT "station_id") FROM stations
UNION ALL
SELECT 'batteries' AS table_name, 'not_null' AS rule, 'battery_id' AS column_name, count(*) FILTER (WHERE "battery_id" IS NULL) AS n FROM batteries
UNION ALL
SELECT 'batteries' AS table_name, 'not_null' AS rule, 'manufacturing_date' AS column_name, count(*) FILTER (WHERE "manufacturing_date" IS NULL) AS n FROM batteries
UNION ALL
SELECT 'batteries' AS table_name, 'not_null' AS rule, 'chemistry_type' AS column_name, count(*) FILTER (WHERE "chemistry_type" IS NULL) AS n FROM batteries
UNION ALL
SELECT 'batteries' AS table_name, 'not_null' AS rule, 'cycle_count' AS column_name, count(*) FILTER (WHERE "cycle_count" IS NULL) AS n FROM batteries
UNION ALL
SELECT 'batteries' AS table_name, 'not_null' AS rule, 'current_health' AS column_name, count(*) FILTER (WHERE "current_health" IS NULL) AS n FROM batteries
UNION ALL
SELECT 'batteries' AS table_name, 'not_null' AS rule, 'nominal_capacity_kwh' AS column_name, count(*) FILTER (WHERE "nominal_capacity_kwh" IS NULL) AS n FROM batteries
UNION ALL
SELECT 'batteries' AS table_name, 'not_null' AS rule, 'status' AS column_name, count(*) FILTER (WHERE "status" IS NULL) AS n FROM batteries
UNION ALL
SELECT 'batteries' AS table_name, 'not_null' AS rule, 'created_at' AS column_name, count(*) FILTER (WHERE "created_at" IS NULL) AS n FROM batteries
UNION ALL
SELECT 'batteries' AS table_name, 'not_null' AS rule, 'updated_at' AS column_name, count(*) FILTER (WHERE "updated_at" IS NULL) AS n FROM batteries
UNION ALL
SELECT 'batteries', 'check', 'cycle_count', count(*) FILTER (WHERE cycle_count IS NOT NULL AND NOT (cycle_count >= 0)) FROM batteries
UNION ALL
SELECT 'batteries', 'check', 'current_health', count(*) FILTER (WHERE current_health IS NOT NULL AND NOT (current_health BETWEEN 0 AND 1 AND (isfinite(current_health) OR isinf(current_health)))) FROM batteries
UNION ALL
SELECT 'batteries', 'enum', 'chemistry_type', count(*) FILTER (WHERE "chemistry_type" IS NOT NULL AND "chemistry_type" NOT IN ('LFP', 'NMC', 'LTO', 'LMFP')) FROM batteries
UNION ALL
SELECT 'batteries', 'enum', 'status', count(*) FILTER (WHERE "status" IS NOT NULL AND "status" NOT IN ('active', 'in_transit', 'charging', 'retired', 'maintenance')) FROM batteries
UNION ALL
SELECT 'batteries', 'enum', 'replacement_risk', count(*) FILTER (WHERE "replacement_risk" IS NOT NULL AND "replacement_risk" NOT IN ('low', 'moderate', 'high', 'critical')) FROM batteries
UNION ALL
SELECT 'batteries', 'primary_key', 'battery_id', count(*) - count(DISTINCT "battery_id") FROM batteries
UNION ALL
SELECT 'vehicles' AS table_name, 'not_null' AS rule, 'vehicle_id' AS column_name, count(*) FILTER (WHERE "vehicle_id" IS NULL) AS n FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'not_null' AS rule, 'fleet_type' AS column_name, count(*) FILTER (WHERE "fleet_type" IS NULL) AS n FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'not_null' AS rule, 'region' AS column_name, count(*) FILTER (WHERE "region" IS NULL) AS n FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'not_null' AS rule, 'city' AS column_name, count(*) FILTER (WHERE "city" IS NULL) AS n FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'not_null' AS rule, 'operator_id' AS column_name, count(*) FILTER (WHERE "operator_id" IS NULL) AS n FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'not_null' AS rule, 'registration_number' AS column_name, count(*) FILTER (WHERE "registration_number" IS NULL) AS n FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'not_null' AS rule, 'status' AS column_name, count(*) FILTER (WHERE "status" IS NULL) AS n FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'not_null' AS rule, 'created_at' AS column_name, count(*) FILTER (WHERE "created_at" IS NULL) AS n FROM vehicles
UNION ALL
SELECT 'vehicles', 'enum', 'fleet_type', count(*) FILTER (WHERE "fleet_type" IS NOT NULL AND "fleet_type" NOT IN ('2W', '3W', 'LCV')) FROM vehicles
UNION ALL
SELECT 'vehicles', 'enum', 'status', count(*) FILTER (WHERE "status" IS NOT NULL AND "status" NOT IN ('active', 'inactive', 'maintenance')) FROM vehicles
UNION ALL
SELECT 'vehicles', 'primary_key', 'vehicle_id', count(*) - count(DISTINCT "vehicle_id") FROM vehicles
UNION ALL
SELECT 'vehicles', 'unique', 'registration_number', count(*) - count(DISTINCT registration_number) FROM vehicles
UNION ALL
SELECT 'swap_events' AS table_name, 'not_null' AS rule, 'event_id' AS column_name, count(*) FILTER (WHERE "event_id" IS NULL) AS n FROM swap_events
UNION ALL
SELECT 'swap_events' AS table_name, 'not_null' AS rule, 'timestamp' AS column_name, count(*) FILTER (WHERE "timestamp" IS NULL) AS n FROM swap_events
UNION ALL
SELECT 'swap_events' AS table_name, 'not_null' AS rule, 'station_id' AS column_name, count(*) FILTER (WHERE "station_id" IS NULL) AS n FROM swap_events
UNION ALL
SELECT 'swap_events' AS table_name, 'not_null' AS rule, 'battery_in_id' AS column_name, count(*) FILTER (WHERE "battery_in_id" IS NULL) AS n FROM swap_events
UNION ALL
SELECT 'swap_events' AS table_name, 'not_null' AS rule, 'battery_out_id' AS column_name, count(*) FILTER (WHERE "battery_out_id" IS NULL) AS n FROM swap_events
UNION ALL
SELECT 'swap_events' AS table_name, 'not_null' AS rule, 'vehicle_id' AS column_name, count(*) FILTER (WHERE "vehicle_id" IS NULL) AS n FROM swap_events
UNION ALL
SELECT 'swap_events' AS table_name, 'not_null' AS rule, 'duration_seconds' AS column_name, count(*) FILTER (WHERE "duration_seconds" IS NULL) AS n FROM swap_events
UNION ALL
SELECT 'swap_events' AS table_name, 'not_null' AS rule, 'energy_delivered_kwh' AS column_name, count(*) FILTER (WHERE "energy_delivered_kwh" IS NULL) AS n FROM swap_events
UNION ALL
SELECT 'swap_events' AS table_name, 'not_null' AS rule, 'outcome' AS column_name, count(*) FILTER (WHERE "outcome" IS NULL) AS n FROM swap_events
UNION ALL
SELECT 'swap_events' AS table_name, 'not_null' AS rule, 'revenue_inr' AS column_name, count(*) FILTER (WHERE "revenue_inr" IS NULL) AS n FROM swap_events
UNION ALL
SELECT 'swap_events' AS table_name, 'not_null' AS rule, 'soh_at_swap' AS column_name, count(*) FILTER (WHERE "soh_at_swap" IS NULL) AS n FROM swap_events
UNION ALL
SELECT 'swap_events' AS table_name, 'not_null' AS rule, 'is_anomalous' AS column_name, count(*) FILTER (WHERE "is_anomalous" IS NULL) AS n FROM swap_events
UNION ALL
SELECT 'swap_events' AS table_name, 'not_null' AS rule, 'created_at' AS column_name, count(*) FILTER (WHERE "created_at" IS NULL) AS n FROM swap_events
UNION ALL
SELECT 'swap_events', 'check', 'duration_seconds', count(*) FILTER (WHERE duration_seconds IS NOT NULL AND NOT (duration_seconds > 0)) FROM swap_events
UNION ALL
SELECT 'swap_events', 'check', 'energy_delivered_kwh', count(*) FILTER (WHERE energy_delivered_kwh IS NOT NULL AND NOT (energy_delivered_kwh >= 0 AND (isfinite(energy_delivered_kwh) OR isinf(energy_delivered_kwh)))) FROM swap_events
UNION ALL
SELECT 'swap_events', 'enum', 'outcome', count(*) FILTER (WHERE "outcome" IS NOT NULL AND "outcome" NOT IN ('success', 'failed_inventory', 'failed_station_offline', 'failed_battery_health', 'cancelled')) FROM swap_events
UNION ALL
SELECT 'swap_events', 'primary_key', 'event_id', count(*) - count(DISTINCT "event_id") FROM swap_events
) a
