"""Column-level cleansing expressions, all built from Spark built-ins."""
