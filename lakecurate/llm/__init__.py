"""Preparing text for language-model training: deduplication, filtering, mixing, packing, token files.

Every operator takes DataFrames and returns DataFrames; ``lakecurate.llm.queries`` applies each
one to a folder of tables. Nothing else in the library imports this package.
"""
