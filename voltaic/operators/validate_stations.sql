SELECT * FROM clean_stations
