SELECT city_id, city_name, area FROM city_info
