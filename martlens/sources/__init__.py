"""Readers for the star tables and the raw order batch."""

from martlens.sources.star import read_order_import, read_star, read_table

__all__ = ["read_order_import", "read_star", "read_table"]
