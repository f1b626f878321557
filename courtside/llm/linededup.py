"""Line dedup by an exact set-similarity join, in DataFrame operations only.

A line is the set of its five-word shingles (a shorter line is one shingle).
Two lines match at a Jaccard similarity of at least ``threshold``, and every
line that matches an earlier one is removed.

Whatever order all shingles stand in, two lines can only reach the threshold if
they share one of their first few shingles (prefix filter).  That is used twice:

1. In the order of hashes, for all lines.  Most lines share none of their first
   shingles with a line of similar size, and need no further work.
2. For the others, from the rarest shingle to the most frequent.  In a large
   group of variants of one line, the shingles that a variant has alone come
   first, so variants that differ too much do not meet.

A line needs one earlier match to go.  So it is compared with the first line of
each group it meets, and only lines that match none of these are compared with
all others.  Equal lines are compared once, as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.sources.tables import read_table
from courtside.storage import staged

SHINGLE_WORDS = 5
#: What parts words besides a space.
BLANKS = "\t\r\f\v"


def text_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``at`` (document id and line number) and ``line`` of every line that has a word."""
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("no", "line"))
    return lines.filter(F.col("line").rlike(f"[^ {BLANKS}]")).select(F.struct("doc", "no").alias("at"), "line")


def with_shingles(lines: DataFrame) -> DataFrame:
    """``lines`` with ``shingles`` in place of ``line``: hashes of its distinct shingles, ascending."""
    line = F.col("line")
    spaced = F.when(line.rlike(f"[{BLANKS}]"), F.translate(line, BLANKS, " " * len(BLANKS))).otherwise(line)
    words = F.transform(F.array_remove(F.split(spaced, " "), ""), lambda word: F.xxhash64(word))
    starts = F.greatest(F.lit(1), F.size("words") - (SHINGLE_WORDS - 1))

    def shingle(first: Column, at: Column) -> Column:
        # Single words are picked because a slice would copy the whole line each time.
        return F.xxhash64(first, *[F.get("words", at + k) for k in range(1, SHINGLE_WORDS)])

    shingles = F.array_distinct(F.sort_array(F.transform(F.slice("words", F.lit(1), starts), shingle)))
    others = [name for name in lines.columns if name != "line"]
    return lines.select(*others, words.alias("words")).select(*others, shingles.alias("shingles"))


def prefix_size(n: Column, threshold: float) -> Column:
    """How many first shingles of a line of ``n`` must hold one of any line that matches it."""
    return n - F.ceil(F.lit(threshold) * n - 1e-9).cast("int") + 1


def distinct_lines(lines: DataFrame, threshold: float) -> DataFrame:
    """Distinct lines: ``key``, number ``n`` of shingles, the ``first`` ones, first place ``at`` and ``copies``."""
    shingled = with_shingles(lines.select("at", line_key(F.col("line")).alias("key"), "line"))
    n = F.size("shingles")
    first = F.slice("shingles", F.lit(1), prefix_size(n, threshold))
    shingled = shingled.select("key", "at", n.alias("n"), first.alias("first"))
    return shingled.groupBy("key", "n", "first").agg(F.min("at").alias("at"), F.count("*").alias("copies"))


def lines_that_meet(distinct: DataFrame, threshold: float) -> DataFrame:
    """Places ``at`` of the lines that share one of their first shingles with a line of similar size."""
    group = Window.partitionBy("shingle").orderBy("n")
    # The line next in size is the likeliest to be near enough.
    near = (F.lag("n").over(group) >= F.lit(threshold) * F.col("n")) | (F.col("n") >= F.lit(threshold) * F.lead("n").over(group))
    return distinct.select("at", "n", F.explode("first").alias("shingle")).select("at", near.alias("near")).filter("near").select("at").distinct()


def shared_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """Lines that may match another: ``at``, number ``n`` of shingles, and those ``shared`` with other lines, rarest first.

    Shingles that only one line has would stand before these.  A line with so many of them that they fill its
    prefix matches nothing and has no row; ``rarest`` is how many shared ones belong to the prefix of the others.
    """
    each = sets.select("at", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    each = each.withColumn("lines", F.count("*").over(Window.partitionBy("shingle"))).filter("lines > 1")
    shared = each.groupBy("at", "n").agg(F.sort_array(F.collect_list(F.struct("lines", "shingle"))).alias("shared"))
    rarest = prefix_size(F.col("n"), threshold) - (F.col("n") - F.size("shared"))
    return shared.select("at", "n", F.col("shared.shingle").alias("shared"), rarest.alias("rarest")).filter("rarest > 0")


def matching_lines(spark: SparkSession, docs: DataFrame, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """Equal and similar lines: ``key`` of a line, and ``earliest``, where a match before it stands.

    Only lines with another copy or an earlier match are returned.
    """
    distinct = staged(spark, distinct_lines(text_lines(docs, id_col, text_col), threshold), "distinct-lines")
    # Written first, so that Spark knows its size and can spare the shuffle of all texts.
    places = lines_that_meet(distinct, threshold).groupBy(F.col("at.doc").alias("doc")).agg(F.collect_list("at.no").alias("nos"))
    places = staged(spark, places, "line-places")
    texts = docs.select(F.col(id_col).alias("doc"), F.split(text_col, "\n").alias("lines")).join(places, "doc")
    lines = texts.select("doc", "lines", F.explode("nos").alias("no")).select(F.struct("doc", "no").alias("at"), F.get("lines", F.col("no")).alias("line"))
    sets = staged(spark, with_shingles(lines.select("at", line_key(F.col("line")).alias("key"), "line")), "line-sets")
    shared = staged(spark, shared_shingles(sets, threshold), "shared-shingles")
    rarest = shared.select("at", "n", F.size("shared").alias("size"), F.posexplode(F.slice("shared", F.lit(1), F.col("rarest"))).alias("place", "shingle"))
    rarest = rarest.select("at", "n", "shingle", (F.col("size") - F.col("place")).alias("left"))

    def matches(pairs: DataFrame) -> DataFrame:
        early, late = (shared.select(F.col("at").alias(k), F.col("n").alias(f"n_{k}"), F.col("shared").alias(f"of_{k}")) for k in ("early", "late"))
        common = F.size(F.array_intersect("of_early", "of_late"))
        enough = common * (1 + threshold) >= F.lit(threshold) * (F.col("n_early") + F.col("n_late")) - 1e-9
        return pairs.join(early, "early").join(late, "late").filter(enough).select("late", "early")

    firsts = rarest.select(F.col("at").alias("late"), F.min("at").over(Window.partitionBy("shingle")).alias("early"))
    settled = staged(spark, matches(firsts.filter("early < late").distinct()), "settled-lines")
    one = rarest.select("shingle", *(F.col(c).alias(f"{c}_1") for c in ("at", "n", "left")))
    two = rarest.join(settled.select(F.col("late").alias("at")), "at", "left_anti")
    two = two.select("shingle", *(F.col(c).alias(f"{c}_2") for c in ("at", "n", "left")))
    others = (
        one.join(two, "shingle")
        .filter(F.col("at_1") < F.col("at_2"))
        .filter(F.least("n_1", "n_2") >= F.lit(threshold) * F.greatest("n_1", "n_2"))
        .filter(F.least("left_1", "left_2") * (1 + threshold) >= F.lit(threshold) * (F.col("n_1") + F.col("n_2")) - 1e-9)
        .select(F.col("at_1").alias("early"), F.col("at_2").alias("late"))
        .distinct()
    )
    similar = settled.union(matches(others)).select(F.col("late").alias("at"), F.col("early").alias("earliest"))
    similar = similar.join(sets.select("at", "key"), "at").select("key", "earliest")
    copies = distinct.filter("copies > 1").select("key", F.col("at").alias("earliest"))
    return similar.union(copies).groupBy("key").agg(F.min("earliest").alias("earliest"))


def line_key(line: Column) -> Column:
    """128 bits that stand for the text of a line."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def repeated_lines(
    spark: SparkSession, docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Numbers of the lines (from 0) of each document that match an earlier line: ``id_col``, ``removed``.

    Lines stand in the order of document id and line number.  Documents without
    such lines, null and empty texts among them, have no row; lines without
    words are never removed.  Ids must be unique.
    """
    lines = text_lines(docs, id_col, text_col)
    matching = staged(spark, matching_lines(spark, docs, threshold, id_col, text_col), "matching-lines")
    return (
        lines.select(line_key(F.col("line")).alias("key"), "at")
        .join(matching, "key")
        .filter("earliest < at")
        .groupBy(F.col("at.doc").alias(id_col))
        .agg(F.sort_array(F.collect_list("at.no")).alias("removed"))
    )


def without_repeated_lines(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every repeated line taken out of the text; other columns and all rows stay as they are."""
    removed = repeated_lines(spark, docs, id_col=id_col, text_col=text_col, **options).toDF("id", "removed")
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row")).join(removed, "id", "left")
    text = F.col("row")[text_col]
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    cleaned = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col("removed").isNull(), text).otherwise(cleaned)
    return rows.select(*((text if name == text_col else F.col("row")[name]).alias(name) for name in docs.columns))


def document_line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, and which of them repeat an earlier line of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    removed = repeated_lines(spark, docs)
    return docs.select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_lines")).join(removed, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed")
    )
