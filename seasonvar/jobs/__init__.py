"""Batch jobs that read from and write to storage. Each is safe to rerun after an interruption."""
