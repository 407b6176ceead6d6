"""Table operators built from DataFrame primitives: deterministic pick per key,
ranking, blocked running values, as-of join, exact percentiles, connected components
and additive fits."""
