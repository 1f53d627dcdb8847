"""Weighing history: storage, row versioning and data quality audits."""
