"""Column expression helpers. Each takes and returns Spark columns without triggering a job."""
