-- The terms that all statements share, as common table expressions. For each entity:
--   typed_*   its INSERT rows, parsed      judged_*    the same with a rejection reason or null
--   winning_* one valid row per key and load      clean_*     one valid row per key

typed_orders AS (
    SELECT
        @integer[r.order_id] AS order_id,
        @integer[r.customer_id] AS customer_id,
        @integer[r.store_id] AS store_id,
        @date[r.order_date] AS order_date,
        @integer[r.promotion_id] AS promotion_id,
        [r.order_id, r.customer_id, r.store_id, r.order_date, r.promotion_id] AS raw_values,
        loaded_at, row_id, @run[loaded_at] AS run_no
    FROM raw_orders r WHERE row_action = 'INSERT'),
judged_orders AS (
    SELECT *, CASE
        WHEN order_id IS NULL THEN 'INVALID_ORDER_ID'
        WHEN customer_id IS NULL THEN 'INVALID_CUSTOMER_ID'
        WHEN store_id IS NULL THEN 'INVALID_STORE_ID'
        WHEN order_date IS NULL THEN 'INVALID_ORDER_DATE_FORMAT'
        WHEN order_date NOT BETWEEN '2018-01-01' AND '2024-09-02' THEN 'OUT_OF_RANGE_ORDER_DATE'
    END AS reason FROM typed_orders),
winning_orders AS (
    FROM judged_orders WHERE reason IS NULL QUALIFY row_number() OVER (
        PARTITION BY order_id, loaded_at ORDER BY order_date DESC, row_id DESC) = 1),
clean_orders AS (FROM winning_orders QUALIFY @latest[order_id]),

typed_order_items AS (
    SELECT
        @integer[r.order_item_id] AS order_item_id,
        @integer[r.order_id] AS order_id,
        @integer[r.product_id] AS product_id,
        coalesce(trim(regexp_replace(r.product_name, '[\s\v]*\(P-\d+\)$', ''), ' '), 'UNKNOWN') AS product_name,
        @integer[r.qty] AS qty,
        @money[r.total_transaction] AS total_transaction,
        [r.order_item_id, r.order_id, r.product_id, r.product_name, r.qty, r.total_transaction]
            AS raw_values,
        loaded_at, row_id, @run[loaded_at] AS run_no
    FROM raw_order_items r WHERE row_action = 'INSERT'),
judged_order_items AS (
    SELECT *, CASE
        WHEN order_item_id IS NULL THEN 'INVALID_ORDER_ITEM_ID'
        WHEN order_id IS NULL THEN 'INVALID_ORDER_ID'
        WHEN product_id IS NULL THEN 'INVALID_PRODUCT_ID'
        WHEN coalesce(qty, 0) <= 0 THEN 'INVALID_QUANTITY'
        WHEN coalesce(total_transaction, 0) <= 0 THEN 'INVALID_TRANSACTION_AMOUNT'
    END AS reason FROM typed_order_items),
winning_order_items AS (
    FROM judged_order_items WHERE reason IS NULL QUALIFY @latest[order_item_id, loaded_at]),
clean_order_items AS (FROM winning_order_items QUALIFY @latest[order_item_id]),

typed_payments AS (
    SELECT
        @integer[r.payment_id] AS payment_id,
        @integer[r.order_id] AS order_id,
        @money[r.payment_amount] AS payment_amount,
        [r.payment_id, r.order_id, r.payment_amount] AS raw_values,
        loaded_at, row_id, @run[loaded_at] AS run_no
    FROM raw_payments r WHERE row_action = 'INSERT'),
judged_payments AS (
    SELECT *, CASE
        WHEN payment_id IS NULL THEN 'INVALID_PAYMENT_ID'
        WHEN order_id IS NULL THEN 'INVALID_ORDER_ID'
        WHEN payment_amount IS NULL THEN 'NON_NUMERIC_AMOUNT'
        WHEN payment_amount <= 0 THEN 'ZERO_OR_NEGATIVE_AMOUNT'
    END AS reason FROM typed_payments),
winning_payments AS (
    FROM judged_payments WHERE reason IS NULL QUALIFY @latest[payment_id, loaded_at]),
clean_payments AS (FROM winning_payments QUALIFY @latest[payment_id]),

typed_returns AS (
    SELECT
        @integer[r.return_id] AS return_id,
        @integer[r.order_item_id] AS order_item_id,
        @money[r.refund] AS refund,
        [r.return_id, r.order_item_id, r.refund] AS raw_values,
        loaded_at, row_id, @run[loaded_at] AS run_no
    FROM raw_returns r WHERE row_action = 'INSERT'),
judged_returns AS (
    SELECT *, CASE
        WHEN return_id IS NULL THEN 'INVALID_RETURN_ID'
        WHEN order_item_id IS NULL THEN 'INVALID_ORDER_ITEM_ID'
        WHEN refund IS NULL THEN 'NON_NUMERIC_REFUND'
        WHEN refund <= 0 THEN 'ZERO_OR_NEGATIVE_REFUND'
    END AS reason FROM typed_returns),
winning_returns AS (
    FROM judged_returns WHERE reason IS NULL QUALIFY @latest[return_id, loaded_at]),
clean_returns AS (FROM winning_returns QUALIFY @latest[return_id]),

typed_shipments AS (
    SELECT
        @integer[r.shipment_id] AS shipment_id,
        @integer[r.order_id] AS order_id,
        upper(trim(r.status, ' ')) AS status,
        [r.shipment_id, r.order_id, r.status] AS raw_values,
        loaded_at, row_id, @run[loaded_at] AS run_no
    FROM raw_shipments r WHERE row_action = 'INSERT'),
judged_shipments AS (
    SELECT *, CASE
        WHEN shipment_id IS NULL THEN 'INVALID_SHIPMENT_ID'
        WHEN order_id IS NULL THEN 'INVALID_ORDER_ID'
        WHEN trim(coalesce(raw_values[3], ''), ' ') IN ('', 'None', 'NA', 'null') THEN 'MISSING_STATUS'
        WHEN status NOT IN ('SHIPPED', 'DELIVERED', 'LATE') THEN 'UNKNOWN_STATUS_VALUE'
    END AS reason FROM typed_shipments),
winning_shipments AS (
    FROM judged_shipments WHERE reason IS NULL QUALIFY @latest[shipment_id, loaded_at]),
clean_shipments AS (FROM winning_shipments QUALIFY @latest[shipment_id]),

typed_stores AS (
    SELECT
        @integer[r.store_id] AS store_id,
        @title[trim(r.city, ' ')] AS city,
        trim(r.address, ' ') AS address,
        @integer[r.pincode] AS pincode,
        coalesce(@title[trim(r.store_manager, ' ')], 'Unassigned') AS store_manager,
        @integer[r.no_of_employees] AS no_of_employees,
        [r.store_id, r.city, r.address, r.pincode, r.store_manager, r.no_of_employees] AS
            raw_values,
        loaded_at, row_id, @run[loaded_at] AS run_no
    FROM raw_stores r WHERE row_action = 'INSERT'),
judged_stores AS (
    SELECT *, CASE
        WHEN store_id IS NULL THEN 'INVALID_STORE_ID'
    END AS reason FROM typed_stores),
winning_stores AS (
    FROM judged_stores WHERE reason IS NULL QUALIFY @latest[store_id, loaded_at]),
clean_stores AS (FROM winning_stores QUALIFY @latest[store_id]),

typed_suppliers AS (
    SELECT
        @integer[r.supplier_id] AS supplier_id,
        upper(trim(r.country, ' ')) AS country,
        @squash[r.vendor_name] AS vendor_name,
        if(length(@digits[r.vendor_contact]) >= 10,
            regexp_replace(r.vendor_contact, '[^0-9+]', '', 'g'), NULL) AS vendor_contact,
        nullif(regexp_extract(lower(trim(r.email_address, ' ')),
            '^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,4}$'), '') AS email_address,
        if(@placeholder[r.address], NULL, @squash[r.address]) AS address,
        [r.supplier_id, r.country, r.vendor_name, r.vendor_contact, r.email_address, r.address]
            AS raw_values,
        loaded_at, row_id, @run[loaded_at] AS run_no
    FROM raw_suppliers r WHERE row_action = 'INSERT'),
judged_suppliers AS (
    SELECT *, CASE
        WHEN supplier_id IS NULL THEN 'INVALID_SUPPLIER_ID'
    END AS reason FROM typed_suppliers),
winning_suppliers AS (
    FROM judged_suppliers WHERE reason IS NULL QUALIFY @latest[supplier_id, loaded_at]),
clean_suppliers AS (FROM winning_suppliers QUALIFY @latest[supplier_id]),

typed_customers AS (
    SELECT
        @integer[r.customer_id] AS customer_id,
        @title[trim(r.city, ' ')] AS city,
        @date[trim(r.signup_date, ' ')] AS signup_date,
        @squash[r.customer_name] AS customer_name,
        @date[trim(r.dob, ' ')] AS dob,
        if(length(@digits[r.phone_number]) = 10, @digits[r.phone_number], NULL) AS phone_number,
        if(@placeholder[r.address], NULL, @squash[r.address]) AS address,
        [r.customer_id, r.city, r.signup_date, r.customer_name, r.dob, r.phone_number,
            r.address] AS raw_values,
        loaded_at, row_id, @run[loaded_at] AS run_no
    FROM raw_customers r WHERE row_action = 'INSERT'),
judged_customers AS (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'INVALID_CUSTOMER_ID'
        WHEN (signup_date <= '2024-09-01') IS NOT TRUE THEN 'INVALID_SIGNUP_DATE'
        WHEN (dob < signup_date) IS NOT TRUE THEN 'INVALID_BIRTH_DATE'
    END AS reason FROM typed_customers),
winning_customers AS (
    FROM judged_customers WHERE reason IS NULL QUALIFY @latest[customer_id, loaded_at]),
clean_customers AS (FROM winning_customers QUALIFY @latest[customer_id]),

typed_employees AS (
    SELECT
        @squash[r.role] AS squashed,
        @integer[r.employee_id] AS employee_id,
        @integer[r.store_id] AS store_id,
        @integer[r.salary] AS salary,
        @squash[r.employee_name] AS employee_name,
        if(@placeholder[r.address], NULL, @squash[r.address]) AS address,
        nullif(regexp_extract(upper(trim(r.pan_no, ' ')), '^[A-Z]{5}[0-9]{4}[A-Z]$'), '') AS pan_no,
        if(length(@digits[r.phone_no]) = 10, @digits[r.phone_no], NULL) AS phone_no,
        upper(@squash[r.department]) AS department,
        @title[squashed] AS role,
        [r.employee_id, r.store_id, r.salary, r.employee_name, r.address, r.pan_no, r.phone_no,
            r.department, r.role] AS raw_values,
        loaded_at, row_id, @run[loaded_at] AS run_no
    FROM raw_employees r WHERE row_action = 'INSERT'),
judged_employees AS (
    SELECT *, CASE
        WHEN employee_id IS NULL THEN 'INVALID_EMPLOYEE_ID'
        WHEN store_id IS NULL THEN 'INVALID_STORE_ID'
        WHEN (salary >= 0) IS NOT TRUE THEN 'INVALID_SALARY'
    END AS reason FROM typed_employees),
winning_employees AS (
    FROM judged_employees WHERE reason IS NULL QUALIFY @latest[employee_id, loaded_at]),
clean_employees AS (FROM winning_employees QUALIFY @latest[employee_id]),

typed_products AS (
    SELECT
        @integer[r.product_id] AS product_id,
        @squash[r.product_category] AS product_category,
        @squash[r.product_name] AS product_name,
        @integer[r.category_id] AS category_id,
        @integer[r.supplier_id] AS supplier_id,
        @money[r.price] AS price,
        [r.product_id, r.product_category, r.product_name, r.category_id, r.supplier_id,
            r.price] AS raw_values,
        loaded_at, row_id, @run[loaded_at] AS run_no
    FROM raw_products r WHERE row_action = 'INSERT'),
judged_products AS (
    SELECT *, CASE
        WHEN product_id IS NULL THEN 'INVALID_PRODUCT_ID'
        WHEN (price >= 0) IS NOT TRUE THEN 'INVALID_PRICE'
    END AS reason FROM typed_products),
winning_products AS (
    FROM judged_products WHERE reason IS NULL QUALIFY @latest[product_id, loaded_at]),
clean_products AS (FROM winning_products QUALIFY @latest[product_id]),

typed_categories AS (
    SELECT
        @squash[r.category_name] AS squashed,
        @integer[r.category_id] AS category_id,
        @title[squashed] AS category_name,
        [r.category_id, r.category_name] AS raw_values,
        loaded_at, row_id, @run[loaded_at] AS run_no
    FROM raw_categories r WHERE row_action = 'INSERT'),
judged_categories AS (
    SELECT *, CASE
        WHEN category_id IS NULL THEN 'INVALID_CATEGORY_ID'
    END AS reason FROM typed_categories),
winning_categories AS (
    FROM judged_categories WHERE reason IS NULL QUALIFY @latest[category_id, loaded_at]),
clean_categories AS (FROM winning_categories QUALIFY @latest[category_id]),

typed_promotions AS (
    SELECT
        @integer[r.promotion_id] AS promotion_id,
        @integer[r.discount] AS discount,
        [r.promotion_id, r.discount] AS raw_values,
        loaded_at, row_id, @run[loaded_at] AS run_no
    FROM raw_promotions r WHERE row_action = 'INSERT'),
judged_promotions AS (
    SELECT *, CASE
        WHEN promotion_id IS NULL THEN 'INVALID_PROMOTION_ID'
        WHEN (discount BETWEEN 0 AND 100) IS NOT TRUE THEN 'INVALID_DISCOUNT'
    END AS reason FROM typed_promotions),
winning_promotions AS (
    FROM judged_promotions WHERE reason IS NULL QUALIFY @latest[promotion_id, loaded_at]),
clean_promotions AS (FROM winning_promotions QUALIFY @latest[promotion_id]),

-- Versions. Each is the last winner before the next change of a tracked column.
store_versions AS (
    @versions[winning_stores; store_id; city, address, pincode, store_manager, no_of_employees]),
supplier_versions AS (
    SELECT *, CASE country WHEN 'INDIA' THEN 'IN' WHEN 'USA' THEN 'US' WHEN 'CHINA' THEN 'CN'
        ELSE 'XX' END AS country_code, country_code = 'IN' AS is_domestic
    FROM (@versions[winning_suppliers; supplier_id; country, vendor_name, address])),
customer_versions AS (
    SELECT v.* REPLACE (w.signup_date AS signup_date)
    FROM (@versions[winning_customers; customer_id; city, address]) v
    JOIN winning_customers w
        ON w.customer_id = v.customer_id AND w.loaded_at = v.effective_start_date),
employee_versions AS (
    @versions[winning_employees; employee_id; store_id, salary, address, department, role]),
product_versions AS (
    SELECT *, CASE WHEN price > 2500 OR (price > 1000 AND price < 1001) THEN 'Luxury (2500+)'
        WHEN price > 1000 THEN 'Premium (1001-2500)' WHEN price >= 250 THEN 'Mid-Range (250-1000)'
        ELSE 'Budget (< 250)' END AS price_tier
    FROM (@versions[winning_products; product_id; price, category_id, supplier_id])),
category_versions AS (
    @versions[winning_categories; category_id; category_name]),
promotion_versions AS (
    SELECT *, CASE WHEN discount > 25 THEN 'High (26%+)' WHEN discount > 10 THEN 'Medium (11-25%)'
        ELSE 'Low (1-10%)' END AS discount_tier
    FROM (@versions[winning_promotions; promotion_id; discount])),

-- Rows of all entities in one shape.
judged_rows AS (
    SELECT 'raw_orders' AS source_table, true AS is_transaction, order_id AS id,
        reason, raw_values, loaded_at, row_id, run_no FROM judged_orders
    UNION ALL SELECT 'raw_order_items', true, order_item_id,
        reason, raw_values, loaded_at, row_id, run_no FROM judged_order_items
    UNION ALL SELECT 'raw_payments', true, payment_id,
        reason, raw_values, loaded_at, row_id, run_no FROM judged_payments
    UNION ALL SELECT 'raw_returns', true, return_id,
        reason, raw_values, loaded_at, row_id, run_no FROM judged_returns
    UNION ALL SELECT 'raw_shipments', true, shipment_id,
        reason, raw_values, loaded_at, row_id, run_no FROM judged_shipments
    UNION ALL SELECT 'raw_stores', false, store_id,
        reason, raw_values, loaded_at, row_id, run_no FROM judged_stores
    UNION ALL SELECT 'raw_suppliers', false, supplier_id,
        reason, raw_values, loaded_at, row_id, run_no FROM judged_suppliers
    UNION ALL SELECT 'raw_customers', false, customer_id,
        reason, raw_values, loaded_at, row_id, run_no FROM judged_customers
    UNION ALL SELECT 'raw_employees', false, employee_id,
        reason, raw_values, loaded_at, row_id, run_no FROM judged_employees
    UNION ALL SELECT 'raw_products', false, product_id,
        reason, raw_values, loaded_at, row_id, run_no FROM judged_products
    UNION ALL SELECT 'raw_categories', false, category_id,
        reason, raw_values, loaded_at, row_id, run_no FROM judged_categories
    UNION ALL SELECT 'raw_promotions', false, promotion_id,
        reason, raw_values, loaded_at, row_id, run_no FROM judged_promotions),
all_versions AS (
    SELECT 'raw_stores' AS source_table, store_id AS id, effective_start_date FROM store_versions
    UNION ALL SELECT 'raw_suppliers', supplier_id, effective_start_date FROM supplier_versions
    UNION ALL SELECT 'raw_customers', customer_id, effective_start_date FROM customer_versions
    UNION ALL SELECT 'raw_employees', employee_id, effective_start_date FROM employee_versions
    UNION ALL SELECT 'raw_products', product_id, effective_start_date FROM product_versions
    UNION ALL SELECT 'raw_categories', category_id, effective_start_date FROM category_versions
    UNION ALL SELECT 'raw_promotions', promotion_id, effective_start_date FROM promotion_versions),
feeds (source_table, is_transaction, column_names) AS (VALUES
    ('raw_orders', true, ['order_id', 'customer_id', 'store_id', 'order_date', 'promotion_id']),
    ('raw_order_items', true, ['order_item_id', 'order_id', 'product_id', 'product_name', 'qty',
        'total_transaction']),
    ('raw_payments', true, ['payment_id', 'order_id', 'payment_amount']),
    ('raw_returns', true, ['return_id', 'order_item_id', 'refund']),
    ('raw_shipments', true, ['shipment_id', 'order_id', 'status']),
    ('raw_stores', false, ['store_id', 'city', 'address', 'pincode', 'store_manager',
        'no_of_employees']),
    ('raw_suppliers', false, ['supplier_id', 'country', 'vendor_name', 'vendor_contact',
        'email_address', 'address']),
    ('raw_customers', false, ['customer_id', 'city', 'signup_date', 'customer_name', 'dob',
        'phone_number', 'address']),
    ('raw_employees', false, ['employee_id', 'store_id', 'salary', 'employee_name', 'address',
        'pan_no', 'phone_no', 'department', 'role']),
    ('raw_products', false, ['product_id', 'product_category', 'product_name', 'category_id',
        'supplier_id', 'price']),
    ('raw_categories', false, ['category_id', 'category_name']),
    ('raw_promotions', false, ['promotion_id', 'discount'])),
runs (run) AS (VALUES (1), (2), (3)),

-- Sales.
sold_lines AS (
    SELECT order_item_id, order_id, product_id, qty, total_transaction,
        order_date, customer_id, store_id, promotion_id,
        @amount[refunded] AS refund_amount, @amount[total_transaction - refund_amount] AS net_revenue,
        refunded IS NOT NULL AS is_returned
    FROM clean_order_items JOIN clean_orders USING (order_id)
    LEFT JOIN (SELECT order_item_id, sum(refund) AS refunded FROM clean_returns GROUP BY ALL)
        USING (order_item_id)),
settled_orders AS (
    SELECT order_id, order_date, customer_id, store_id, promotion_id,
        @amount[paid] AS payment_amount, coalesce(status, 'PENDING') AS shipment_status
    FROM clean_orders
    LEFT JOIN (SELECT order_id, sum(payment_amount) AS paid FROM clean_payments GROUP BY ALL)
        USING (order_id)
    LEFT JOIN (SELECT order_id, arg_max(status, shipment_id) AS status FROM clean_shipments
        GROUP BY ALL) USING (order_id)),
order_sales AS (
    FROM settled_orders
    LEFT JOIN (SELECT order_id, @line_totals[] FROM sold_lines GROUP BY ALL) USING (order_id)),
trading_days AS (
    SELECT order_date, @amount[sum(gross)] AS gross_revenue, @amount[sum(refunds)] AS total_refunds,
        @amount[sum(net)] AS net_revenue, count(*) AS total_orders,
        @count[sum(units)] AS total_units_sold
    FROM order_sales GROUP BY ALL),
store_sales AS (
    SELECT s.store_id, s.city, s.pincode, s.store_manager, count(order_id) AS orders,
        @amount[sum(net)] AS revenue, @count[sum(o.units)] AS units, @count[sum(o.lines)] AS lines,
        @count[sum(o.returned)] AS returned,
        count(*) FILTER (shipment_status = 'SHIPPED') AS shipped,
        count(*) FILTER (shipment_status = 'LATE') AS late,
        count(*) FILTER (shipment_status IN ('DELIVERED', 'LATE')) AS arrived
    FROM clean_stores s JOIN store_versions v ON v.store_id = s.store_id
    LEFT JOIN order_sales o ON o.store_id = v.store_id AND @in_force[v; order_date]
    GROUP BY ALL),

-- The fact rows that each run writes when it follows only new items and new orders.
orders_by_run AS (FROM runs JOIN winning_orders ON run_no <= run QUALIFY @latest[run, order_id]),
lines_written AS (
    SELECT run, order_item_id, order_id, product_id, qty, total_transaction,
        order_date, customer_id, store_id, promotion_id,
        @amount[refunded] AS refund_amount, @amount[total_transaction - refund_amount] AS net_revenue,
        refunded IS NOT NULL AS is_returned
    FROM (SELECT *, run_no AS run FROM winning_order_items QUALIFY @latest[run_no, order_item_id])
    JOIN orders_by_run USING (run, order_id)
    LEFT JOIN (
        SELECT run, order_item_id, sum(refund) AS refunded
        FROM (FROM runs JOIN winning_returns ON run_no <= run QUALIFY @latest[run, return_id])
        GROUP BY ALL) USING (run, order_item_id)),
orders_written AS (
    SELECT run, order_id, order_date, customer_id, store_id, promotion_id,
        @amount[paid] AS payment_amount, coalesce(status, 'PENDING') AS shipment_status
    FROM orders_by_run
    LEFT JOIN (
        SELECT run, order_id, sum(payment_amount) AS paid
        FROM (FROM runs JOIN winning_payments ON run_no <= run QUALIFY @latest[run, payment_id])
        GROUP BY ALL) USING (run, order_id)
    LEFT JOIN (
        SELECT run, order_id, arg_max(status, shipment_id) AS status
        FROM (FROM runs JOIN winning_shipments ON run_no <= run QUALIFY @latest[run, shipment_id])
        GROUP BY ALL) USING (run, order_id)
    WHERE run_no = run),
-- Versions as each run knows them: one that a later run closes is still open.
versions_by_run AS (
    SELECT *, lead(effective_start_date, 1, TIMESTAMP '9999-12-31') OVER (
        PARTITION BY run, source_table, id ORDER BY effective_start_date) AS effective_end_date
    FROM runs JOIN all_versions ON @run[effective_start_date] <= run),

-- The size of each table after a refresh of run 1's rows, and after a second with all the rest.
stored_rows AS (
    SELECT 'clean' AS layer, source_table, min(run_no) AS run_no FROM judged_rows
    WHERE reason IS NULL GROUP BY source_table, id
    UNION ALL SELECT 'dead_letter', source_table, run_no FROM judged_rows WHERE reason IS NOT NULL
    UNION ALL SELECT 'dimension', source_table, @run[effective_start_date] FROM all_versions
    UNION ALL SELECT 'fact', 'raw_orders', min(run_no) FROM winning_orders GROUP BY order_id
    UNION ALL SELECT 'fact', 'raw_order_items', min(run) FROM (
        SELECT order_item_id, run FROM lines_written WHERE run = 1
        UNION ALL SELECT order_item_id, run_no FROM clean_order_items
        WHERE run_no > 1 AND order_id IN (SELECT order_id FROM clean_orders))
    GROUP BY order_item_id),
table_sizes AS (
    SELECT layer, source_table, is_transaction,
        count(*) FILTER (run_no = 1) AS old_rows, count(run_no) AS new_rows
    FROM (
        SELECT 'clean' AS layer, * FROM feeds
        UNION ALL SELECT if(is_transaction, 'dead_letter', 'dimension'), * FROM feeds
        UNION ALL SELECT 'fact', * FROM feeds WHERE source_table LIKE 'raw_order%')
    LEFT JOIN stored_rows USING (layer, source_table)
    GROUP BY ALL)
