"""Multi-step jobs that write tables or results. Each is safe to rerun, even after an interruption."""
