SELECT source_table, row_id, raw_values, reason AS rejection_reason, loaded_at AS quarantined_at
FROM judged_rows WHERE NOT is_transaction AND reason IS NOT NULL
