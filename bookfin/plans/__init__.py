"""Measures and reports composed from the operators."""
