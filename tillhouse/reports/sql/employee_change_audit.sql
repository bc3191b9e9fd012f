WITH compared AS (
    SELECT n.employee_id, n.loaded_at, o.salary AS old_salary, n.salary AS new_salary, list_filter([
        if(n.address IS DISTINCT FROM o.address, 'address', NULL),
        if(n.department IS DISTINCT FROM o.department, 'department', NULL),
        if(n.employee_name IS DISTINCT FROM o.employee_name, 'employee_name', NULL),
        if(n.pan_no IS DISTINCT FROM o.pan_no, 'pan_no', NULL),
        if(n.phone_no IS DISTINCT FROM o.phone_no, 'phone_no', NULL),
        if(n.role IS DISTINCT FROM o.role, 'role', NULL),
        if(n.salary IS DISTINCT FROM o.salary, 'salary', NULL),
        if(n.store_id IS DISTINCT FROM o.store_id, 'store_id', NULL)],
        lambda c: c IS NOT NULL AND o.employee_id IS NOT NULL) AS changed_columns
    FROM winning_employees n
    ASOF LEFT JOIN winning_employees o ON o.employee_id = n.employee_id AND n.loaded_at > o.loaded_at)
SELECT c.employee_id, c.loaded_at AS changed_at,
    CASE WHEN old_salary IS NULL THEN 'INSERT' WHEN v.employee_id IS NULL THEN 'SCD1'
        ELSE 'SCD2' END AS change_type,
    changed_columns, old_salary, new_salary
FROM compared c
LEFT JOIN employee_versions v ON v.employee_id = c.employee_id AND effective_start_date = c.loaded_at
