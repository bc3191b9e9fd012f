"""Data quality checks and audits. Parquet enforces no constraints, so violations are reported here."""
