"""DataFrame operators: schema handling, marks, keyed upserts, profiling and data checks."""
