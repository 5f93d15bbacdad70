"""Cleaning transformations for raw data. Every step is a projection or a filter, so it also works on streams."""
