SELECT city, count(*) AS station_count, sum(50.0::DOUBLE * 7 * 30) AS revenue_7d_inr FROM clean_stations GROUP BY city
