"""Removal of passages that earlier documents have already, by winnowing over word hashes.

A passage is a run of ``min_words`` words or more, wherever it starts and ends within its lines. Each
window of ``min_words`` words is marked by the least hash of the half-length word runs in it, so equal
windows have equal marks. Neighbouring windows with the same mark form one stretch, and only stretches
whose mark occurs elsewhere are looked at further: those equal to an earlier stretch are deleted whole,
and the rest, at the edges of repeated passages, are compared window by window. This finds every
repeated window, while most of the text never becomes more than one row per stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.llm.storage import written

DOC = ["id", "version"]
#: The characters that the regular expression \s matches.
SPACES = " \t\n\x0b\f\r"


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents' ids and texts; ``version`` tells texts with the same id apart."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("version", F.xxhash64("text"))


def split_words() -> Column:
    return F.split(F.btrim("text", F.lit(SPACES)), r"\s+", -1)


def over_slices(df: DataFrame, column: str, length: int, combine) -> DataFrame:
    """Replace each element by one value for it and those behind it, ``length`` in all.

    At the end of the array, values stand for as many elements as are left; ``combine`` must skip nulls.
    Each pass joins the values of three slices that touch or overlap, so few passes cover a long slice.
    """

    def joined(*steps: int) -> Column:
        return F.transform(column, lambda x, i: combine(x, *(F.get(column, i + step) for step in steps)))

    reach = 1
    while reach < length:
        longer = min(3 * reach, length)
        df = df.withColumn(column, joined(*sorted({min(reach, longer - reach), longer - reach})))
        reach = longer
    return df


def part_length(min_words: int) -> int:
    """Words in the runs that are hashed once and stand for the words of all windows around them."""
    return (min_words + 1) // 2


def with_parts(texts: DataFrame, min_words: int, *carry: str) -> DataFrame:
    """Documents with the hashes of all their runs of half a window's words as ``parts``, one per word."""
    hashed = texts.select(*DOC, *carry, F.transform(split_words(), lambda w: F.xxhash64(w)).alias("parts"))
    return over_slices(hashed, "parts", part_length(min_words), F.xxhash64)


def content(start: Column, words: Column, min_words: int) -> Column:
    """A hash of a number of words from ``start``, made from the parts that cover them."""
    part = part_length(min_words)
    last = start + words - part
    covering = F.transform(F.sequence(start, last, F.lit(part)), lambda i: F.get("parts", i))
    return F.xxhash64(words, covering, F.get("parts", last))


def marked_stretches(texts: DataFrame, min_words: int) -> DataFrame:
    """One row per stretch of windows with the same mark: first window, number of windows and content hash."""
    parts = with_parts(texts.where(F.col("text").rlike(r"\S")), min_words).withColumn("marks", F.col("parts"))
    marks = over_slices(parts, "marks", min_words - part_length(min_words) + 1, F.least)
    count = F.size("parts") - (min_words - 1)
    numbers = F.when(count > 0, F.sequence(F.lit(0), count - 1))
    starts = F.filter(numbers, lambda i: (i == 0) | (F.get("marks", i) != F.get("marks", i - 1)))

    def stretch(start: Column, i: Column) -> Column:
        windows = F.coalesce(F.get("starts", i + 1), count) - start
        return F.struct(
            start.alias("start"),
            windows.alias("windows"),
            F.get("marks", start).alias("mark"),
            content(start, windows + (min_words - 1), min_words).alias("content"),
        )

    return (
        marks.select(*DOC, "parts", "marks", starts.alias("starts"))
        .select(*DOC, F.explode(F.transform("starts", stretch)).alias("stretch"))
        .select(*DOC, "stretch.*")
    )


def is_repeat(min_words: int) -> Column:
    """Whether ``origin`` is in another document, or ends before the window at ``start``.

    A window that overlaps its own first occurrence, as in a line said many times, is part of it.
    """
    same_document = F.col("id").eqNullSafe(F.col("origin.id")) & (F.col("version") == F.col("origin.version"))
    return ~same_document | (F.col("start") >= F.col("origin.start") + min_words)


def repeated_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """The runs of words that an earlier place has already: document, first and last word."""
    stretches = written(marked_stretches(texts, min_words), "marked-stretches")
    place = F.struct(*DOC, "start")
    # The lookup tables are written first: Spark splits the hot keys of a join only if neither side is
    # still being aggregated in the same stage, and a passage may stand in a third of all documents.
    # Places are compared by hash here, as Spark adds up plain numbers without sorting all stretches.
    shared = written(
        stretches.withColumn("place", F.xxhash64(*DOC, "start"))
        .groupBy("mark")
        .agg(
            F.min("place").alias("least"),
            F.max("place").alias("most"),
            (F.min("content") != F.max("content")).alias("varied"),
            F.max("windows").alias("longest"),
        )
        .where((F.col("least") != F.col("most")) | (F.col("longest") > min_words))
        .select("mark", "varied"),
        "shared-marks",
    )
    matched = written(stretches.join(shared, "mark"), "matched-stretches")
    first = written(matched.groupBy("mark", "content").agg(F.min(place).alias("origin")), "first-stretches")
    compared = written(
        matched.join(first, ["mark", "content"]).select(
            *DOC, "start", "windows", "mark", "varied", is_repeat(min_words).alias("repeat")
        ),
        "compared-stretches",
    )
    whole = compared.where("repeat").select(
        *DOC, F.col("start").alias("first"), (F.col("start") + F.col("windows") + (min_words - 2)).alias("last")
    )
    # A stretch with more windows than a window has words can repeat itself.
    edges = compared.where(~F.col("repeat") & (F.col("varied") | (F.col("windows") > min_words)))
    windows = written(edge_windows(texts, edges, min_words), "edge-windows")
    origins = written(
        windows.groupBy("mark", "content")
        .agg(F.min(place).alias("origin"), F.max(place).alias("most"))
        .where("origin != most")
        .drop("most"),
        "first-windows",
    )
    single = (
        windows.join(origins, ["mark", "content"])
        .where(is_repeat(min_words))
        .select(*DOC, F.col("start").alias("first"), (F.col("start") + (min_words - 1)).alias("last"))
    )
    return whole.unionByName(single)


def edge_windows(texts: DataFrame, edges: DataFrame, min_words: int) -> DataFrame:
    """Every window of the given stretches, with its own content hash."""
    of_document = edges.groupBy(F.col("id").alias("of"), F.col("version").alias("of_version")).agg(
        F.collect_set(F.struct("start", "windows", "mark")).alias("edges")
    )

    def windows(edge: Column) -> Column:
        return F.transform(
            F.sequence(edge["start"], edge["start"] + edge["windows"] - 1),
            lambda s: F.struct(
                s.alias("start"), edge["mark"].alias("mark"), content(s, F.lit(min_words), min_words).alias("content")
            ),
        )

    joined = texts.join(of_document, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")))
    return (
        with_parts(joined, min_words, "edges")
        .select(*DOC, F.explode(F.flatten(F.transform("edges", windows))).alias("window"))
        .select(*DOC, "window.*")
    )


def merged_runs(runs: DataFrame) -> DataFrame:
    """Per document, its deleted runs of words, joined where they touch or overlap, in order."""
    order = Window.partitionBy(*DOC).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > F.col("reached") + 1, F.lit(True)).cast("int")
    return (
        runs.repartition("id")
        .withColumn("reached", reached)
        .withColumn("stretch", F.sum(opens).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*DOC, "stretch")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy(*DOC)
        .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("deleted"))
    )


def with_kept_text(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by what is left without the ``deleted`` runs of words.

    A line break on either side of a deleted run stays, unless nothing is left on that side.
    """
    words = F.regexp_extract_all("text", F.lit(r"(?:\A\s+)?\S+\s*"), F.lit(0))

    def before(run: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get("deleted", i - 1)["last"] + 1)
        kept = F.array_join(F.slice("words", start + 1, run["first"] - start), "")
        bare = F.rtrim(kept, F.lit(SPACES))
        breaks = F.get("words", run["last"]).contains("\n") & ~F.get("words", run["first"] - 1).contains("\n")
        return F.when(run["last"] == F.size("words") - 1, bare).when(breaks, F.concat(bare, F.lit("\n"))).otherwise(kept)

    end = F.element_at("deleted", -1)["last"] + 1
    rest = F.slice("words", end + 1, F.size("words") - end)
    left = F.concat(F.array_join(F.transform("deleted", before), ""), F.array_join(rest, ""))
    changed = F.size("deleted") > 0
    return docs.withColumn("words", F.when(changed, words)).withColumn("text", F.when(changed, left).otherwise(F.col("text")))


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50
) -> DataFrame:
    """Delete from every document the passages that a document before it has, or its own text above.

    Documents come in the order of their ids, null ids first. Passages are compared word by word,
    whatever white space and line breaks stand between the words. Returns one row per input row: the
    id, the remaining ``text``, ``deleted`` (runs of word numbers from 0, both ends included) and
    ``deleted_words``. Repeated rows with the same id and text count as one document and keep the
    same text. A null text counts as empty. Other columns are not read.
    """
    texts = keyed(docs, id_col, text_col)
    deleted = merged_runs(repeated_runs(texts, min_words)).withColumnRenamed("id", "of").withColumnRenamed("version", "of_version")
    joined = texts.join(
        deleted, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left"
    ).withColumn("deleted", F.coalesce("deleted", F.array().cast("array<struct<first:int,last:int>>")))
    count = F.aggregate("deleted", F.lit(0), lambda n, d: n + d["last"] - d["first"] + 1)
    return with_kept_text(joined).select(
        F.col("id").alias(id_col), F.col("text").alias(text_col), "deleted", count.alias("deleted_words")
    )
