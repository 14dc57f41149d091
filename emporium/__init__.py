"""emporium: a Spark warehouse for an online shop.

Raw inputs (nightly catalog copies, a database change feed and a click log)
are turned into dimensions, facts, daily / trailing / to-date summaries and
sixteen business reports, in batch and as Structured Streaming jobs.
"""

__all__ = ["config"]
