"""Batch jobs that move data between layers. Each is safe to rerun after an interruption."""
