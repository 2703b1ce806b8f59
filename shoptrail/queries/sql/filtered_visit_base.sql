SELECT * EXCLUDE (kind, categories) FROM standard_base
