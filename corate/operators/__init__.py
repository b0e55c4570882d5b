"""Operators: DataFrame-to-DataFrame steps over ratings and the rating graph."""
