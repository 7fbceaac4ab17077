"""Data mart reports on sales, products, customers and deliveries.

Window functions in these modules run on daily, weekly or monthly aggregates per product or
customer. Partition size is therefore bounded by the date range, regardless of lines per key.
"""
