"""Spark jobs that turn project, ticket, sheet and test data into the tables of a delivery dashboard."""

__version__ = "0.1.0"
