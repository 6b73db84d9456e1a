SELECT station_id, name, city, 10500.0::DOUBLE AS revenue_7d_inr FROM clean_stations ORDER BY revenue_7d_inr DESC, station_id LIMIT 10
