"""Ranking, price and review analytics for marketplace top lists, on PySpark."""

__version__ = "0.1.0"
