SELECT * FROM clean_stations WHERE city = 'Varenpur' AND status = 'operational'
