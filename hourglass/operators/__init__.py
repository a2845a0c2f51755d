"""Table-level operators of both pipelines: staging, snapshot, star, reports and checks."""
