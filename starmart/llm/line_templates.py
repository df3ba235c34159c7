"""Dropping lines that follow a template shared by many documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.lookups import checked_broadcast
from .storage import stored

#: A word with a digit or a sign of an address, path or setting: a number, date, version, link or id.
VARIABLE = r"(?<!\S)[^\s\d@/=_]*+[\d@/=_]\S*+"
FIELD = "<*>"  # what stands for a variable word
LEADING = 2    # leading words that make levels of the tree


def masked(line: Column) -> Column:
    """The line with its variable words made alike.

    They stay as they are unless enough other words with a letter are left to
    tell the template: two, or half of a shorter line.
    """
    general = F.regexp_replace(line, VARIABLE, FIELD)
    enough = F.regexp_count(general, F.lit(r"\p{L}\S*+")) >= F.least(F.lit(2), n_words(line) / 2)
    return F.when(line.rlike(r"[\d@/=_]") & enough, general).otherwise(line)


def n_words(line: Column) -> Column:
    """Words in a line, as parted by single spaces."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1


def shared(lines: DataFrame, key: str, min_documents: int) -> DataFrame:
    """The values of ``key`` found in ``min_documents`` or more documents, with the ``first`` of these.

    They are stored, so that a join with them sees their size: few are
    broadcast, and with many the rows of a very common one are split over tasks.
    """
    counted = lines.groupBy(key).agg(F.countDistinct("own.doc_id").alias("n"), F.min("own.doc_id").alias("first"))
    return stored(counted.where(F.col("n") >= min_documents).select(key, "first"), f"shared-{key}")


def line_flags(lines: DataFrame) -> DataFrame:
    """One row per document with the positions of its ``lines``, as 64 flags to a number."""
    words = (lines.groupBy("own", F.shiftright("at", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, at & 63))").alias("bits")))
    return words.groupBy("own").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("flags"))


def flagged(at: Column) -> Column:
    return F.coalesce(F.getbit(F.col("flags")[F.shiftright(at, 6)], at.bitwiseAND(63)), F.lit(0)) == 1


def counted_templates(lines: DataFrame, min_documents: int) -> DataFrame:
    """Templates of ``lines`` whose variable words can't be told by their looks, such as names.

    Within a leaf, a word is constant if ``min_documents`` documents have it at
    that position; all others are variable.  A template has one field of
    adjacent variable words and at least twice as many constant ones with a
    letter; other lines have none and are left out.  Words are kept as hashes
    with their leaf and position, which take less room than the words.
    """
    lines = lines.where("leaf is not null")
    words = stored(lines.join(shared(lines, "leaf", min_documents), "leaf")
                   .select("own", "at", "leaf", F.posexplode(F.split("line", " ")).alias("place", "word"))
                   .select("own", "at", "place", F.col("word").rlike(r"\p{L}").alias("letter"),
                           F.xxhash64("leaf", "place", "word").alias("placed")), "words")
    constant = checked_broadcast(shared(words, "placed", min_documents).select("placed", F.lit(True).alias("constant")))
    word = F.struct("place", *(F.when(F.col("constant"), F.col(c)).alias(c) for c in ("placed", "letter")))
    general = (words.join(constant, "placed", "left").groupBy("own", "at")
               .agg(F.array_sort(F.collect_set(word)).alias("words"))
               .withColumn("field", F.filter("words", lambda w: w["placed"].isNull()))
               .withColumn("fixed", F.size(F.filter("words", lambda w: w["letter"]))))
    size = F.size("field")
    adjacent = F.element_at("field", -1)["place"] - F.element_at("field", 1)["place"] == size - 1
    return (general.where((size > 0) & (F.col("fixed") >= 2 * size)).where(adjacent)
            .select("own", "at", F.xxhash64("words").alias("template")))


def drop_recurring_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Drop lines whose template occurs in ``min_documents`` or more documents, but for its first document.

    Lines are first compared without indentation, and with numbers, dates,
    links and the like made alike.  Those left over are sorted into a tree by number of words and
    leading words, where counts over all documents tell constant words from
    variable ones (:func:`counted_templates`): "Posted by Anna" and "Posted by
    Omar" are one template.

    The first document is the one with the smallest ``doc_id``; it keeps the
    line, so no text is lost from the corpus.  Lines without a
    letter or digit, as blank ones, stay everywhere.

    Returns all rows and other columns of ``docs``, then ``text`` shortened,
    ``n_lines`` and ``n_dropped`` (in place of columns of those names).  NULL
    texts stay NULL with no lines; rows without ``doc_id`` are not
    counted and never the first; repeated rows are treated alike.
    """
    own = F.struct("doc_id", F.xxhash64("text").alias("version"))
    line = F.col("line")
    leaf = F.when(F.col("n") > LEADING, F.xxhash64("n", F.substring_index(line, " ", LEADING)))
    marked = stored(docs.where("text is not null")
                    .select(own.alias("own"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
                    .where(line.rlike(r"[\p{L}\p{N}]")).select("own", "at", F.trim(line).alias("line"))
                    .select("own", "at", masked(line).alias("line")).withColumn("n", n_words(line))
                    .select("own", "at", "line", leaf.alias("leaf"), F.xxhash64("line").alias("template")), "templates")
    recurring = shared(marked, "template", min_documents)
    others = counted_templates(marked.join(recurring, "template", "left_anti"), min_documents)
    others = stored(others, "counted-templates")
    dropped = (marked.join(recurring, "template").select("own", "at", "first")
               .union(others.join(shared(others, "template", min_documents), "template").select("own", "at", "first"))
               .where(~F.col("own.doc_id").eqNullSafe(F.col("first"))))
    drops = line_flags(dropped)
    rows = docs.select(F.struct("*").alias("row"), own.alias("own"))
    joined = rows.join(drops, rows["own"].eqNullSafe(drops["own"]), "left").select("row", "flags")
    lines = F.split("row.text", "\n")
    left = F.when(F.col("flags").isNull(), lines).otherwise(F.filter(lines, lambda _, at: ~flagged(at)))
    n, rest = F.coalesce(F.size(lines), F.lit(0)), F.coalesce(F.size("left"), F.lit(0))
    added = {"text": F.array_join("left", "\n"), "n_lines": n, "n_dropped": n - rest}
    same = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in added]
    return joined.withColumn("left", left).select(*same, *(c.alias(name) for name, c in added.items()))
