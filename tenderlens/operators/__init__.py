"""DataFrame operators: cleaning, profiling, conformed rows, flags, matrix, forecasts."""
