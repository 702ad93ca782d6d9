"""Cleaning, profiling and market analysis of vehicle listings."""
