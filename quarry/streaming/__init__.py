"""Structured Streaming versions of the incremental analyses.

Each stream has a ``start_*`` function that starts the streaming query over a
folder where input files land, and a ``current_*`` function that reads the
result the query has made durable so far.
"""
