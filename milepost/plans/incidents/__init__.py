"""Support tickets: incidents, their change history, and the underlying problems."""
