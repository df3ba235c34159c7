"""starmart: a dimensional warehouse built from Spark DataFrame operations.

The library lands source tables as dated CSV, loads typed staging tables,
builds surrogate-keyed type-1 dimensions, a calendar, transaction and daily
fact tables, keeps type-2 history of changing attributes, and checks keys and
references.  Generic building blocks live in ``functions`` (column
expressions), ``operators`` (DataFrame to DataFrame transformations),
``sources`` (readers, writers and the versioned table store) and
``streaming``; ``plans`` assembles them into the travel booking mart and
``jobs`` runs the daily end-to-end work.
"""

__version__ = "0.1.0"
