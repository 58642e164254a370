"""Fuzzy matching of survey district spellings to the official district list of their state,
producing the crosswalk the flow jobs join on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Matches below this similarity are left unmatched.
MIN_SIMILARITY = 0.7


def name_key(c: Column) -> Column:
    """Normal form of a name: lower case, then only Unicode letters and digits are kept, so
    case, spaces, punctuation and combining marks do not affect matching."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "")


def similarity(a: Column, b: Column) -> Column:
    """1 - edit distance / longer length, in code points; two empty forms score 0."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(0.0)).otherwise(
        F.lit(1.0) - F.levenshtein(a, b).cast("double") / longest.cast("double")
    )


def build_crosswalk(
    spellings: DataFrame, standard: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Best standard district name of the same state for each distinct (state_code, district).

    The official list is a small dimension that Spark broadcasts by size; each spelling is
    scored against the districts of its own state only, so the work per spelling is bounded by
    the largest state's district count. The best candidate wins if it scores at least
    ``min_similarity``, ties going to the smallest name in code-point order; otherwise
    ``matched_district`` is null and ``score`` is the best score found (null when the state has
    no candidates).
    """
    spelled = spellings.select("state_code", "district").distinct()
    spelled = spelled.withColumn("_key", name_key(F.col("district")))
    cand = standard.select(
        F.col("state_code").alias("_c_code"),
        F.col("district_name").alias("_c_name"),
        name_key(F.col("district_name")).alias("_c_key"),
    )
    pairs = spelled.join(cand, spelled["state_code"] == cand["_c_code"], "left")
    scored = pairs.withColumn(
        "_score", F.when(F.col("_c_name").isNotNull(), similarity(F.col("_key"), F.col("_c_key")))
    )
    best = scored.groupBy("state_code", "district").agg(
        F.min(F.struct((-F.col("_score")).alias("neg"), F.col("_c_name").alias("name"))).alias("b")
    )
    score = -F.col("b.neg")
    return best.select(
        "state_code",
        "district",
        F.when(score >= F.lit(min_similarity), F.col("b.name")).alias("matched_district"),
        score.alias("score"),
    )
