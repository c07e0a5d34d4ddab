"""Analyses that take typed DataFrames and return an unsorted DataFrame with unrounded values.

``movies`` and ``users`` are keyword-only everywhere, so that they can't be swapped by accident.
Non-finite ratings are excluded and repeated ratings are included, unless a function documents
otherwise.
"""
