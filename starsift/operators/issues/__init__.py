"""Rule-based issue classification: matching, reporting and validation against manual labels."""
