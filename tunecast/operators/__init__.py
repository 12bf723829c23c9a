"""DataFrame-to-DataFrame operators: preparation joins, matching, profiling, sampling."""
