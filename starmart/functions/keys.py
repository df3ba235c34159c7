"""Hashed surrogate keys.

A surrogate key is the lower-case hex MD5 of the key's text.  Each key column
is cast to text (integers in plain decimal, text as written, so '0737' and
'1E10' stay as they are), a NULL part is replaced by a fixed marker text, and
the parts are joined with '-'.  Because the key is a pure function of the
natural key, every version of an entity shares it and no lookup table is
needed to compute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a NULL key part; md5 of it is
# f14cc5cdce0420f4a5a6b6d9d7b85f39.
NULL_KEY_MARKER = "_dbt_utils_surrogate_key_null_"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols) -> Column:
    """MD5 hex of the key columns' text, NULL parts replaced by the marker."""
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [F.coalesce(_as_col(c).cast("string"), F.lit(NULL_KEY_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def scd_id(key, ts) -> Column:
    """Version id of a type-2 row: MD5 hex of key text, '|' and the timestamp.

    The timestamp is formatted as 'yyyy-MM-dd HH:mm:ss' from a timestamp
    without zone, so the id does not depend on the session time zone.
    """
    ts_text = F.date_format(_as_col(ts).cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss")
    return F.md5(F.concat_ws("|", _as_col(key).cast("string"), ts_text))
