"""Readers for the raw tender tables."""

from tenderlens.sources.tables import read_table

__all__ = ["read_table"]
