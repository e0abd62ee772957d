"""Whole jobs built from the operators, and per-query entry points over a folder of input tables."""
