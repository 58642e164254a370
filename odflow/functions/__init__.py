"""Column functions built from Spark built-ins, plus the small per-geometry helpers."""
