"""Readers for the landed feed tables, the registry and the daily archive."""
