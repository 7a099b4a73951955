"""DataFrame -> DataFrame operators: hits, flags, metrics, sessions, cells."""
