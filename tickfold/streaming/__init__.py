"""Streaming views of the feed that stay exact with arbitrarily late or duplicate data.

Trades and candles can arrive days late, so a watermark would drop rows, and without one Spark's
state store never evicts keys. It is therefore used only for low-cardinality keys: product, or route
and window. State that grows with data volume is stored in tables partitioned by day, and each
micro-batch reads and rewrites only the affected partitions.
"""
