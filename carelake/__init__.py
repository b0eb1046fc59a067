"""Spark data lake for health insurance data: ingestion, validation, enrichment, publishing and reporting."""
