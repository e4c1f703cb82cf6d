"""Schemas, thresholds and column expressions."""

from pmflow.functions import columns, schemas

__all__ = ["columns", "schemas"]
