"""Data quality audits that explain which records the load and the report exclude, and why."""
