"""Table operators: aggregates, orderings, joins, graph work and sketches."""
