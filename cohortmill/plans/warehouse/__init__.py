"""Warehouse-wide jobs: feasibility, simple cohorts, data quality, measurements and extracts."""
