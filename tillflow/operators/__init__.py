"""Operators: deduplication, parsing and validation, loyalty enrichment and table projections."""
