"""The stages that maintain the warehouse: clean tables, then dimensions, then facts.

Each stage runs inside a transaction opened by its caller and raises on failure.
"""
