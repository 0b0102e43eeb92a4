"""Column-level building blocks: time helpers, predicates, scalar features, aggregates."""
