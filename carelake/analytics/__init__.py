"""Reports on claims, billing, patients and procedures."""
