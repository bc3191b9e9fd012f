"""Market basket analysis, duplicate customer detection and sketch-based estimates."""
