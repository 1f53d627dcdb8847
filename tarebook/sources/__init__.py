"""Readers for Parquet tables, file stores, CSV files, tenant inboxes and JSON settings documents."""
