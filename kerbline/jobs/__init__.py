"""Batch entry points that read and write tables. Each is safe to rerun after an interruption."""
