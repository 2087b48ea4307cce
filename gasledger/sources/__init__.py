"""Readers for landed and configuration tables, and the stored-table layer."""
