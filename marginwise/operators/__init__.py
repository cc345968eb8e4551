"""Analyses, as functions from DataFrames to DataFrames.

Money stays an exact decimal throughout. An operator that needs a threshold or a global rank runs
the jobs for it when it is called; the others only build a plan. Operators that take ``summary``
may read it more than once, so hand them the stored table or a materialized frame.
"""
