SELECT battery_id,
       CASE WHEN avg_temperature IS NULL OR peak_temperature IS NULL THEN NULL
            ELSE least(greatest(0.5 * greatest(0.0, (avg_temperature - 20.0) / 35.0)
                 + 0.3 * greatest(0.0, (peak_temperature - 35.0) / 25.0) + 0.2 * least(1.0, cycle_count / 2000.0), 0.0), 1.0)
       END::DOUBLE AS thermal_stress
FROM clean_batteries
