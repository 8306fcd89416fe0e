"""Generic DataFrame operators: lookups, version selection, data quality and graph labelling."""
