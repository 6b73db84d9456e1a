SELECT * FROM clean_vehicles
