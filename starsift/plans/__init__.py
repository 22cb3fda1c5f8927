"""Plans compose operators into pipelines. Each plan is a set of named, lazily derived tables."""
