"""Manually maintained sheets: the project-to-account mapping and the KPI thresholds."""
