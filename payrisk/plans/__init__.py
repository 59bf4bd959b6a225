"""Jobs over a lake folder: each function takes (spark, lake_dir) and returns a DataFrame.

Functions that have side effects (writing silver, gold, the warehouse, stream sinks) write
under a fresh run folder inside the shared checkpoint folder and return what they wrote.
"""
