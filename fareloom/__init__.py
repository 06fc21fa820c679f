"""Mailing, visit and order analytics for an airline's online shop, built on PySpark."""

__version__ = "0.1.0"
