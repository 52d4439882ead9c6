"""Runnable jobs: each takes (spark, data_root) and resolves default parameters."""
