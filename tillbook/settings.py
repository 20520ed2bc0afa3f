"""Business parameters for the predefined queries. Library functions receive these values as arguments."""

from datetime import date

# Start of the current, incomplete year, which period comparisons exclude.
OPEN_YEAR_START = date(2025, 1, 1)

# Backtests and models train on sales before this date and are evaluated on the rest.
HOLDOUT_START = date(2024, 1, 1)

# Date formats known to occur in exports; the first matching format is used.
MIXED_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy", "yyyyMMdd")

# Baseline segment for each dimension, against which the other segments are compared.
BASELINE_SEGMENTS = {"discount_applied": "No", "location": "Shop-Floor"}
