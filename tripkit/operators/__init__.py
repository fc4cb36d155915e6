"""DataFrame -> DataFrame operators. None of them collects data to the driver; each is a
plan of built-in Spark expressions, aggregates, windows and joins."""
