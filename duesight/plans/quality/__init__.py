"""Raw feed profiling, identity conflict reports and data quality checks."""
