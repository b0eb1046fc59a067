"""Feed validation, standardisation and data quality reports."""
