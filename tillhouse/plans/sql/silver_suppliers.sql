SELECT supplier_id, country, vendor_name, vendor_contact, email_address, address,
    loaded_at AS dw_loaded_at
FROM clean_suppliers
