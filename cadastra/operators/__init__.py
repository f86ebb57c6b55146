"""Generic table operators."""
