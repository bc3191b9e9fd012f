SELECT customer_id, city, signup_date, customer_name, dob, phone_number, address,
    effective_start_date, effective_end_date, is_current
FROM customer_versions
