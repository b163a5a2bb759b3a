"""Sentiment analysis of short posts, rating analytics and keyed collections on PySpark."""

__version__ = "0.2.0"
