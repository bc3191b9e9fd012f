SELECT store_id, city, address, pincode, store_manager, no_of_employees, loaded_at AS dw_loaded_at
FROM clean_stores
