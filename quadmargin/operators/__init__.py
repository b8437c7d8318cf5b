"""Reusable DataFrame operators.

Each operator takes and returns DataFrames (or, for training passes, a handful
of sums collected from one Spark aggregate).  The named jobs in
``quadmargin.plans`` compose them.
"""
