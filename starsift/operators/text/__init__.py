"""Text operators that transform one category's reviews into cleaned documents, terms and vectors."""
