SELECT 'raw_stores' AS table_name, store_id AS business_key, 'NOT_NULL' AS constraint_type,
    'city' AS column_names FROM clean_stores WHERE city IS NULL
UNION ALL SELECT 'raw_suppliers', supplier_id, 'NOT_NULL', 'country'
    FROM clean_suppliers WHERE country IS NULL
UNION ALL SELECT 'raw_suppliers', supplier_id, 'NOT_NULL', 'vendor_name'
    FROM clean_suppliers WHERE vendor_name IS NULL
UNION ALL SELECT 'raw_customers', customer_id, 'NOT_NULL', 'city'
    FROM clean_customers WHERE city IS NULL
UNION ALL SELECT 'raw_customers', customer_id, 'NOT_NULL', 'customer_name'
    FROM clean_customers WHERE customer_name IS NULL
UNION ALL SELECT 'raw_employees', employee_id, 'NOT_NULL', 'employee_name'
    FROM clean_employees WHERE employee_name IS NULL
UNION ALL SELECT 'raw_categories', category_id, 'NOT_NULL', 'category_name'
    FROM clean_categories WHERE category_name IS NULL
UNION ALL SELECT 'raw_products', product_id, 'NOT_NULL', 'product_name'
    FROM clean_products WHERE product_name IS NULL
UNION ALL SELECT 'raw_products', product_id, 'NOT_NULL', 'category_id'
    FROM clean_products WHERE category_id IS NULL
UNION ALL SELECT 'raw_products', product_id, 'NOT_NULL', 'supplier_id'
    FROM clean_products WHERE supplier_id IS NULL
UNION ALL SELECT 'raw_stores', store_id, 'CHECK', 'pincode'
    FROM clean_stores WHERE pincode < 110000 OR pincode > 999999
UNION ALL SELECT 'raw_stores', store_id, 'CHECK', 'no_of_employees'
    FROM clean_stores WHERE no_of_employees < 0
UNION ALL SELECT 'raw_suppliers', supplier_id, 'UNIQUE', 'email_address'
    FROM clean_suppliers QUALIFY count(email_address) OVER (PARTITION BY email_address) > 1
UNION ALL SELECT 'raw_categories', category_id, 'UNIQUE', 'category_name'
    FROM clean_categories QUALIFY count(category_name) OVER (PARTITION BY category_name) > 1
UNION ALL SELECT 'raw_stores', store_id, 'UNIQUE', 'address,pincode'
    FROM clean_stores QUALIFY count(address || pincode) OVER (PARTITION BY address, pincode) > 1
