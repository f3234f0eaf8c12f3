"""DataFrame operators: pure functions from DataFrames to a DataFrame; none of them writes.

``eav`` selects, extracts, resolves and pivots store values; ``requests``, ``approvals`` and
``totals`` build the archive outputs; ``skew`` and ``ordering`` keep joins and per-group orderings
balanced when a few keys hold most of the rows.
"""
