SELECT store_id, store_name, store_city, store_location, store_open_date FROM toy_stores
