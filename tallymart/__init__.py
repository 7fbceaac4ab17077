"""A Spark sales data mart that loads order lines and CDC feeds into a validated star schema."""

__version__ = "0.1.0"
