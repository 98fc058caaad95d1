"""Pluggable pipeline stages: PDF reader, OCR, item extractor, embedder and standardizer.

Each is a function over Columns or DataFrames, so stages built from native Spark expressions run in
the JVM. `adapters` wraps plain Python functions as stages.
"""

from itemflow.backends.base import Backends, BackendUnavailable, Embedder

__all__ = ["BackendUnavailable", "Backends", "Embedder"]
