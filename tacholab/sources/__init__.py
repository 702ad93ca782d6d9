"""Readers for tables and uploaded files, and writers for job outputs and keyed tables."""
