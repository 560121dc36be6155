"""Models trained on the embeddings, and similarity search.

Spark reduces all rows to small aggregates; only those, or a fixed-size seed sample, are collected to the driver.
"""
