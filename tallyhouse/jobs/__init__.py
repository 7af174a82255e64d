"""Jobs that update stored tables. Each is idempotent and safe to rerun after an interruption."""
