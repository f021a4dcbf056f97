"""DataFrame-to-DataFrame operators: cleaning, sequences, gaps, joins, profiles."""
