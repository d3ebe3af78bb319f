"""Pipelines of the warehouse: source loads, dimensions, facts and reports.

Each job takes ``(spark, root)`` where ``root`` is the folder of raw extracts, and returns a
lazy DataFrame. The building blocks they compose take DataFrames, so a scheduler can feed
them from catalog tables or yesterday's state instead.
"""
