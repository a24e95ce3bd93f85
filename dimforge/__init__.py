"""dimforge: a dimensional warehouse builder for point-of-sale extracts on Spark.

Lands flat, untyped sales records, cleans and types them, extracts
deduplicated dimensions with repeatable surrogate keys, resolves a fact table
through null-safe lookups, checks keys and references before publishing each
run, and reports on sales and revenue.
"""

__version__ = "0.1.0"
