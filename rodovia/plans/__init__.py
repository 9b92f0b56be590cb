"""The accident pipeline and the jobs built on it: lookups, audits, reports, models."""
