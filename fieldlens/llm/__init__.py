"""Jobs that prepare text for training language models.

Each module is one job on Spark DataFrames; nothing else in the library
imports this package.
"""
