"""Role-based access to PII in each report. Unlisted roles see masked values."""

# Roles authorized to read each report's PII columns.
CUSTOMER_SEGMENT_READERS = ("SYSADMIN", "COMPLIANCE_ROLE")
EMPLOYEE_RECORD_READERS = ("SYSADMIN", "COMPLIANCE_ROLE", "HR_ROLE")
CUSTOMER_VALUE_READERS = (
    "ACCOUNTADMIN",
    "SYSADMIN",
    "MANAGER_ROLE",
    "COMPLIANCE_ROLE",
    "MARKETING_ROLE",
)
LABOR_COST_READERS = (
    "ACCOUNTADMIN",
    "SYSADMIN",
    "HR_ROLE",
    "FINANCE_ROLE",
    "MANAGER_ROLE",
)
STORE_MANAGER_READERS = ("ACCOUNTADMIN", "SYSADMIN", "MANAGER_ROLE", "HR_ROLE")
DELIVERY_CONTACT_READERS = (
    "ACCOUNTADMIN",
    "SYSADMIN",
    "MANAGER_ROLE",
    "LOGISTICS_ROLE",
)

# Placeholder values shown to unauthorized roles.
MASKED = "*** MASKED ***"
MASKED_NAME = "***MASKED_NAME***"
MASKED_ADDRESS = "***MASKED_ADDRESS***"
NOT_ON_FILE = "NOT_ON_FILE"
