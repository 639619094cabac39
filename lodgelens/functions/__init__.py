"""Column expressions, and the few helpers that run on Arrow batches inside tasks."""
