"""Transformations that build category and product reports from raw reviews and product metadata."""
