"""Data sources and storage: databases, CSV files and warehouse tables."""
