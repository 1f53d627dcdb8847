"""Structured Streaming jobs that keep history, metrics, deliveries and monitors up to date.

Corrections can arrive years after the original weighing, so no job uses a watermark. State is stored in
Parquet tables that batch jobs can also read, and every batch is idempotent and safe to replay on restart.
"""
