"""Domain-independent utilities: skew-aware joins, exact medians and shared storage."""
