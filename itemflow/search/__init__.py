"""Similarity joins between two DataFrames of vectors."""

from itemflow.search.index import NearestSearch, VectorIndex

__all__ = ["NearestSearch", "VectorIndex"]
