"""DataFrame -> DataFrame steps: cleaning, fences, profiling, lookups, reports."""
