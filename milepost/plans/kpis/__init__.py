"""Dashboard KPIs, evaluated against their current targets."""
