"""Procurement and sales analytics on Apache Spark.

Ingests purchase, price list, sales and freight invoice extracts into raw tables, aggregates them
into a summary by vendor and brand, and reports on spend, margin and inventory.
"""

__version__ = "0.1.0"
