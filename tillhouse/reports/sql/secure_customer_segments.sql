SELECT unnest(['COMPLIANCE_ROLE', 'MARKETING_ROLE']) AS caller_role, customer_id, city, signup_date,
    unnest([customer_name, '***MASKED_NAME***']) AS secure_customer_name,
    unnest([phone_number, '***-***-' || phone_number[7:]]) AS secure_phone_number,
    date_sub('year', dob, DATE '2024-09-01')::INT AS current_age,
    CASE WHEN current_age > 60 THEN '60+ (Seniors)' WHEN current_age > 40 THEN '41-60 (Gen X)'
        WHEN current_age > 25 THEN '26-40 (Millennials)' WHEN current_age > 17 THEN '18-25 (Gen Z)'
        ELSE 'Under 18 (Minor)' END AS age_segment,
    is_current
FROM customer_versions WHERE is_current
