"""A food-delivery data warehouse on Spark: staging, dimensions, facts, and restaurant and courier settlements."""

__version__ = "0.2.0"
