"""PII detection and redaction using only built-in Spark functions, so no Python runs on the executors."""
