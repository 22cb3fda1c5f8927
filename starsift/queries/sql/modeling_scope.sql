SELECT * EXCLUDE (comparison_exclusion_reason) FROM text_foundation WHERE comparison_exclusion_reason IS NULL
