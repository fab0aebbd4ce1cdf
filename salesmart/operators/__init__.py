"""Reusable DataFrame operators: conforming, dense keys and running totals, joins, report
summaries, hierarchy resolution and approximate aggregates."""
