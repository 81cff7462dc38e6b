"""End-to-end jobs. Each module holds DataFrame-level jobs and entry points of (spark, data_dir)."""
