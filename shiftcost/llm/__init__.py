"""Operators that prepare text for language-model training.

Each module holds one operator over Spark DataFrames; ``catalog`` runs them
over a folder of tables. Nothing else in the library imports this package.
"""
