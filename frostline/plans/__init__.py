"""Multi-step plans built from the operators (classification, as-of limits, rebuilds)."""
