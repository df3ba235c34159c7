"""Joins of a star schema: surrogate-key lookups, drill-across, NULL-safe join.

Join strategy.  A dimension side is broadcast only after its row count has
been checked against a bound (``broadcast_rows``); a larger one is joined by
shuffle, where adaptive execution splits the partitions of hot keys (one
agency customer may hold a tenth of all bookings).  The fact side is never
broadcast, and lookups never drop or multiply fact rows unless the dimension
key itself repeats.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that lookups broadcast to every executor; a
# key and a 32-character surrogate key take well under 100 bytes a row.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Planner size estimate above which a frame is not even counted: it cannot
# be under the row bound.
COUNT_ONLY_BELOW_BYTES = 1 << 30


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (no job is run), None if unknown."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    size = size if isinstance(size, int) else int(size.toString())
    unknown = int(df.sparkSession.conf.get("spark.sql.defaultSizeInBytes", str(2**63 - 1)))
    return None if size >= unknown else size


def _clearly_too_big(df: DataFrame) -> bool:
    size = estimated_bytes(df)
    return size is not None and size > COUNT_ONLY_BELOW_BYTES


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      known_rows: int | None = None) -> DataFrame:
    """Hint ``df`` for broadcast only if it has at most ``max_rows`` rows.

    ``known_rows`` is an exact count already at hand (a stored table's count
    recorded when it was written).  Otherwise a frame the planner already
    estimates above a gigabyte is rejected without a job, and any other is
    counted, stopping past the bound.  Above the bound the frame is returned
    unhinted and joined by shuffle.
    """
    if max_rows <= 0:
        return df
    if known_rows is None:
        if _clearly_too_big(df):
            return df
        known_rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if known_rows <= max_rows else df


def bounded_counts(frames: Mapping[str, DataFrame], max_rows: int = DEFAULT_BROADCAST_ROWS) -> dict[str, int]:
    """Row counts of several frames in one job, each capped at ``max_rows + 1``.

    Enough to decide which of them may be broadcast, without counting a
    large one to the end; frames the planner estimates above a gigabyte are
    reported as over the bound without being read.
    """
    too_big = {name: max_rows + 1 for name, df in frames.items() if _clearly_too_big(df)}
    parts = [df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
             for name, df in frames.items() if name not in too_big]
    if not parts:
        return too_big
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {**too_big, **{r["name"]: r["n"] for r in union.collect()}}


def dimension_lookup(fact: DataFrame, dim: DataFrame, fact_col: str, nk_col: str, sk_col: str,
                     out_col: str | None = None, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                     dim_rows: int | None = None) -> DataFrame:
    """Add the dimension's surrogate key to each fact row (left join).

    Rows whose ``fact_col`` is NULL or names no dimension row get a NULL key;
    there is no "unknown" member.  A repeated dimension key repeats the
    matching fact rows, as a plain join does.
    """
    out_col = out_col or sk_col
    nk_tmp = f"__nk_{out_col}"
    keys = dim.select(F.col(nk_col).alias(nk_tmp), F.col(sk_col).alias(out_col))
    keys = checked_broadcast(keys, broadcast_rows, dim_rows)
    return fact.join(keys, fact[fact_col] == keys[nk_tmp], "left").drop(nk_tmp)


def role_playing_lookup(fact: DataFrame, dim: DataFrame, roles: Mapping[str, str], nk_col: str,
                        sk_col: str, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                        dim_rows: int | None = None) -> DataFrame:
    """Look one dimension up once per role, e.g. origin and destination.

    ``roles`` maps each fact column to the name of its surrogate-key column.
    Each role is an independent lookup; the dimension is size-checked once.
    """
    keys = dim.select(F.col(nk_col).alias("__nk"), F.col(sk_col).alias("__sk"))
    keys = checked_broadcast(keys, broadcast_rows, dim_rows)
    out = fact
    for fact_col, out_col in roles.items():
        role_keys = keys.select(F.col("__nk").alias(f"__nk_{out_col}"), F.col("__sk").alias(out_col))
        out = out.join(role_keys, out[fact_col] == role_keys[f"__nk_{out_col}"], "left") \
                 .drop(f"__nk_{out_col}")
    return out


def calendar_lookup(fact: DataFrame, calendar: DataFrame, date_col: str,
                    out_col: str = "date_id", calendar_rows: int | None = None) -> DataFrame:
    """Map ``date_col`` to the calendar key; NULL when outside the calendar.

    The calendar's size is the number of days it spans, so it is broadcast
    when ``calendar_rows`` (that number) is given, or after a checked count.
    """
    keys = calendar.select(F.col("date_id").alias(out_col))
    if calendar_rows is not None and calendar_rows <= DEFAULT_BROADCAST_ROWS:
        keys = F.broadcast(keys)
    else:
        keys = checked_broadcast(keys)
    renamed = keys.withColumnRenamed(out_col, "__cal_key")
    joined = fact.join(renamed, fact[date_col] == renamed["__cal_key"], "left")
    return joined.withColumn(out_col, F.col("__cal_key")).drop("__cal_key")


def drill_across(left: DataFrame, right: DataFrame, key: str, out_key: str) -> DataFrame:
    """Full outer join of two aggregates on ``key``; NULL keys never match.

    ``out_key`` is the key of whichever side is present.  Gaps are left NULL.
    Both inputs are aggregates (one row per key), so the join is small.
    """
    l = left.withColumnRenamed(key, "__lkey")
    r = right.withColumnRenamed(key, "__rkey")
    joined = l.join(r, F.col("__lkey") == F.col("__rkey"), "full")
    other = [c for c in joined.columns if c not in ("__lkey", "__rkey")]
    return joined.select(F.coalesce("__lkey", "__rkey").alias(out_key), *other)


def inner_join(left: DataFrame, right: DataFrame, key: str, null_safe: bool = True,
               suffixes: Sequence[str] = ("_x", "_y")) -> DataFrame:
    """Inner join on a same-named column, in the manner of a pandas merge.

    NULL keys match each other when ``null_safe`` (the default), otherwise
    SQL equality applies.  The key appears once; other columns present on
    both sides get ``suffixes``.  Columns: key, left columns, right columns.
    """
    shared = (set(left.columns) & set(right.columns)) - {key}
    lsel = [F.col(c).alias(c + suffixes[0] if c in shared else c) for c in left.columns if c != key]
    rsel = [F.col(c).alias(c + suffixes[1] if c in shared else c) for c in right.columns if c != key]
    l = left.select(F.col(key).alias("__lkey"), *lsel)
    r = right.select(F.col(key).alias("__rkey"), *rsel)
    cond = l["__lkey"].eqNullSafe(r["__rkey"]) if null_safe else l["__lkey"] == r["__rkey"]
    joined = l.join(r, cond, "inner")
    lnames = [c + suffixes[0] if c in shared else c for c in left.columns if c != key]
    rnames = [c + suffixes[1] if c in shared else c for c in right.columns if c != key]
    return joined.select(F.col("__lkey").alias(key), *lnames, *rnames)
