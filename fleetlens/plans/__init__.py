"""Business logic: DataFrame transformations that neither read the current time nor modify tables.

Most are lazy. A few materialize an expensive intermediate result in the shared directory to avoid recomputing it.
"""
