"""Audits of telemetry and stored tables for missing, late, duplicate or invalid data."""
