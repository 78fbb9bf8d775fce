"""Table operators: series windows, aggregates, JSON attributes, merges, audits."""
