SELECT t.band, t.band_order, count(b.battery_id) AS battery_count
FROM (VALUES ('End-of-Life (<60%)', 1, 0.0, 0.60), ('Degraded (60-70%)', 2, 0.60, 0.70), ('Fair (70-80%)', 3, 0.70, 0.80),
             ('Good (80-90%)', 4, 0.80, 0.90), ('Excellent (>90%)', 5, 0.90, 1.01)) AS t(band, band_order, lo, hi)
LEFT JOIN clean_batteries b ON b.current_health > t.lo AND b.current_health <= t.hi
GROUP BY t.band, t.band_order
