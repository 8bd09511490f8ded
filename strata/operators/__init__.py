"""DataFrame operators that need more than one built-in: deduplication,
version end-dating, dense surrogate keys, size-checked broadcast joins and
generic data-quality checks."""
