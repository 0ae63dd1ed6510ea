"""Row-level building blocks: column expressions and small NumPy helpers that run on executors."""
