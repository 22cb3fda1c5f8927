"""LLM training data preparation: filtering, deduplication, mixing, formatting and tokenisation.

Each operator is a module of DataFrame functions. ``starsift.llm.queries`` applies them to a directory of tables with
production parameters. The rest of starsift does not depend on this package.
"""
