"""Small helpers for the NumPy arithmetic that runs inside Spark tasks."""
