"""DataFrame -> DataFrame operators: cleaning, merges, families, checks and reports."""
