"""DataFrame-to-DataFrame operators: current versions, builders, checks, joins, measures and periods."""
