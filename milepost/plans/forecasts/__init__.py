"""Forecast models, each trained on data before a cutoff date and evaluated on data from that date onward."""
