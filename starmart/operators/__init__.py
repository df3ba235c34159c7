"""Generic DataFrame operators of a dimensional warehouse.

Nothing here knows about travel: dimensions, lookups, daily aggregates,
top-k reports, type-2 history and data checks all take their tables and
column names as arguments.
"""
