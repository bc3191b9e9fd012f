WITH counted AS (
    SELECT 'raw_customers' AS source_table, [count(customer_id), count(city), count(signup_date),
        count(customer_name), count(dob), count(phone_number), count(address)] AS counts
    FROM clean_customers
    UNION ALL SELECT 'raw_employees', [count(employee_id), count(store_id), count(salary),
        count(employee_name), count(address), count(pan_no), count(phone_no), count(department),
        count(role)]
    FROM clean_employees),
listed AS (
    SELECT source_table, unnest(column_names) AS column_name, unnest(counts) AS values_stored
    FROM counted JOIN feeds USING (source_table))
SELECT source_table AS table_name, column_name, CASE
        WHEN column_name IN ('customer_name', 'employee_name') THEN 'PII:IDENTIFIER'
        WHEN column_name = 'pan_no' THEN 'PII:HIGHLY_SENSITIVE'
        WHEN column_name IN ('dob', 'phone_number', 'phone_no', 'salary', 'address')
            THEN 'PII:SENSITIVE'
    END AS pii_tag, values_stored, if(pii_tag IS NULL, values_stored, 0) AS values_exposed
FROM listed
