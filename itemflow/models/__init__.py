"""Lightweight models trained on the logs and the catalog to replace or validate hosted model calls."""
