SELECT supplier_id, country, country_code, is_domestic, vendor_name, vendor_contact,
    email_address, address, effective_start_date, effective_end_date, is_current
FROM supplier_versions
