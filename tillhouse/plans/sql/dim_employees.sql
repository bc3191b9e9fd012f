SELECT employee_id, store_id, salary, employee_name, address, pan_no, phone_no, department, role,
    effective_start_date, effective_end_date, is_current
FROM employee_versions
