"""DataFrame operators that the jobs compose: lookups, ordering-aware windows, reshaping, graphs."""
