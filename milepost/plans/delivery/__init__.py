"""Delivery projects: their value, their milestones and the report that the dashboard is built on."""
