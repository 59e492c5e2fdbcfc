"""Profiling, validation, declarative data quality checks, reconciliation and audits."""
