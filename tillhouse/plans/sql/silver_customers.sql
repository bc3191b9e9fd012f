SELECT customer_id, city, signup_date, customer_name, dob, phone_number, address,
    loaded_at AS dw_loaded_at
FROM clean_customers
