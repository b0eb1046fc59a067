"""Enriched datasets and business metrics built from the clean tables."""
