"""DataFrame operators shared across jobs. Each is designed to handle heavily skewed keys."""
