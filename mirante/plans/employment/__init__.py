"""Formal hirings and separations: the signed ledger, its data quality checks and derived metrics."""
