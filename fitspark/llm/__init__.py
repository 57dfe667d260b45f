"""Preparation of training text for language models.

Each module holds one operator that takes and returns DataFrames, and the job
that applies it to a folder of tables. Nothing else in the library imports this
subpackage.
"""
