"""Readers for the warehouse's source tables and staged upload files."""

from gatehouse.sources.tables import read_table

__all__ = ["read_table"]
