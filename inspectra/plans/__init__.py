"""Runnable jobs, the staged pipeline, the merged feed table and SQL views."""
