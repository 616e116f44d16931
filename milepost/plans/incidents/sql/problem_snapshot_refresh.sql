SELECT * EXCLUDE (short_description) FROM problems
