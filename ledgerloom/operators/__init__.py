"""Reusable DataFrame operators: keys, joins, aggregates, windows, sampling."""
