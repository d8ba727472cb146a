"""touchline: football feeds to a season-stable star schema, as Spark jobs.

Subpackages: ``functions`` (column expressions, similarity helpers),
``operators`` (generic DataFrame operators), ``sources`` (feed access and
stored tables), ``plans`` (the jobs and the query functions) and
``streaming`` (Structured Streaming jobs).
"""
