"""Vault and lending-market analytics on Spark.

Landed chain logs are selected and decoded into typed event tables, replicated
vault tables are reduced to their live rows, and a flow fact, daily and user
marts, dashboard reports and data-quality checks are built from them with the
DataFrame API, in batch or incrementally with Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
