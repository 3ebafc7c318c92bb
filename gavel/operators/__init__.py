"""Reusable DataFrame operators: normalisation, keyed aggregates, series, ranks and joins."""
