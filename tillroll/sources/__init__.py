"""Readers for the exported tables and writers for result tables."""
