"""Operators for preparing language-model training text with Spark.

Every module holds one operator with its own general interface, and one small
``*_query`` function that applies it to a folder of stored tables.
"""
