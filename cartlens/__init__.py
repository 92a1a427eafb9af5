"""Marketplace analytics on Spark: order facts, churn marts, reports, segments and models."""

__version__ = "0.1.0"
