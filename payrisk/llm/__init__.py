"""Operators for preparing large text corpora for model training.

Every operator takes and returns DataFrames. ``queries`` holds ready-made jobs over a lake folder.
"""
