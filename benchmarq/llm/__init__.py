"""Preparing text for language-model training: removing copies, screening, packing and counting.

Operators take DataFrames and return DataFrames; ``queries`` applies them to the tables in a folder.
"""
