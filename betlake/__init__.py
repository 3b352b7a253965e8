"""betlake: lakehouse jobs for a multi-tenant sports-betting and casino wallet business, on Apache Spark.

The library reads the raw landing tables (legacy sportsbook replicas and the tenant-wide wallet),
builds the sports-wager fact, the player dimension, monthly activity and lifecycle, eight monthly
risk rules with a weighted score, validation reports and streaming ingests. Every job is a
DataFrame plan: Catalyst chooses the physical strategy, and Python only wires plans together.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
