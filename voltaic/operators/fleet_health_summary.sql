SELECT count(*) AS total_batteries, rha(avg(current_health), 4) AS avg_soh, rha(median(current_health), 4) AS median_soh,
       rha(avg(cycle_count), 1) AS avg_cycles,
       MAP {'Excellent': count(*) FILTER (WHERE current_health >= 0.9),
            'Good': count(*) FILTER (WHERE current_health >= 0.8 AND current_health < 0.9),
            'Fair': count(*) FILTER (WHERE current_health >= 0.7 AND current_health < 0.8),
            'Degraded': count(*) FILTER (WHERE current_health >= 0.6 AND current_health < 0.7),
            'EOL': count(*) FILTER (WHERE current_health < 0.6)} AS soh_distribution,
       (SELECT map_from_entries(list((replacement_risk, n))) FROM
          (SELECT replacement_risk, count(*) AS n FROM clean_batteries WHERE replacement_risk IS NOT NULL GROUP BY 1) r) AS risk_distribution,
       count(*) FILTER (WHERE status = 'active' AND current_health < 0.68) AS replace_within_30_days
FROM clean_batteries
