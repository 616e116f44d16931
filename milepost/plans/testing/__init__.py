"""Acceptance test datasets built from raw test-management API responses."""
