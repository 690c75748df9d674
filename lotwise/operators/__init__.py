"""Relational operators the models are built from: skew-safe joins, per-group picks, quantiles."""
