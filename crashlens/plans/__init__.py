"""Analyses, data-quality checks and the daily report job, as lazy plans."""
