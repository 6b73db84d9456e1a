SELECT * FROM clean_batteries
