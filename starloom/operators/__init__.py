"""Table-level operators: staging, keys, dimensions, history, fact, checks, profiling."""
