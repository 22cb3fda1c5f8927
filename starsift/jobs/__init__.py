"""Restartable batch jobs that write their results to storage. Run them with ``python -m starsift``."""
