"""Spark-native building-inspection risk analytics.

Inspectors land free-text notes and photo records; a labelling service stores
defect labels for both. This package turns those tables into room and property
risk scores, keeps them current with Structured Streaming, and serves them
through views, reports, evidence listings and per-property summaries.

Every operator is a function from DataFrames to DataFrames, so batch jobs,
streaming micro-batches and ad-hoc analysis share one implementation.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
