"""Filtering, beat detection, wave measurement and rhythm analysis of electrocardiograms.

The wave measurements are heuristics for exploring collections of recordings. They are not clinically validated and
must not be used for diagnosis.
"""
