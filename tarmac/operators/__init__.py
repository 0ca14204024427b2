"""Reusable DataFrame operators: grouping and ranking, distributions, audits, summaries, sampling."""
