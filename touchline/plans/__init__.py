"""The jobs, and ``queries``: every query as a function of (spark, folder)."""
