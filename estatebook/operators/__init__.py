"""Tenant-agnostic DataFrame transformations.

All operators are designed for skewed data, where a single key may account for a third of the rows.
"""
