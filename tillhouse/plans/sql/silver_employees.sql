SELECT employee_id, store_id, salary, employee_name, address, pan_no, phone_no, department, role,
    loaded_at AS dw_loaded_at
FROM clean_employees
