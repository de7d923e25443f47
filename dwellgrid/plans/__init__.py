"""Batch jobs and reports.

Functions named with a verb, such as ``count_flows``, are DataFrame transformations. Entry points
are named after their output, such as ``cell_flows``, and take a session and the input directory.
A ``.sql`` file of the same name holds the equivalent DuckDB query, for reference and testing.
"""
