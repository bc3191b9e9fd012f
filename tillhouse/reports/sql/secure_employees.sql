SELECT unnest(['HR_ROLE', 'MANAGER_ROLE']) AS caller_role, employee_id, store_id, department, role,
    unnest([employee_name, '***MASKED_NAME***']) AS secure_employee_name,
    unnest([address, '***MASKED_ADDRESS***']) AS secure_address,
    unnest([phone_no, coalesce('***-***-' || phone_no[7:], 'NOT_ON_FILE')]) AS secure_phone_no,
    unnest([pan_no, coalesce(pan_no[:2] || '******' || pan_no[9:], 'NOT_ON_FILE')]) AS secure_pan_no,
    unnest([salary, NULL]) AS secure_salary,
    CASE WHEN salary > 75000 THEN 'Band D (75K+)' WHEN salary > 50000 THEN 'Band C (50-75K)'
        WHEN salary >= 25000 THEN 'Band B (25-50K)' ELSE 'Band A (< 25K)' END AS salary_band,
    is_current
FROM employee_versions WHERE is_current
