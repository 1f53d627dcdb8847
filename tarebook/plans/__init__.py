"""End-to-end jobs that orchestrate ingestion, validation, storage and delivery in a safe order."""
