"""Warehouse pipelines, from source rows through the raw tables to the learning report."""
