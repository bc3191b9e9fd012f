"""Tillhouse: a retail data warehouse on Spark, from raw text feeds to masked business reports."""

__version__ = "0.2.0"
