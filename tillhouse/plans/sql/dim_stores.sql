SELECT store_id, city, address, pincode, store_manager, no_of_employees, effective_start_date,
    effective_end_date, is_current
FROM store_versions
