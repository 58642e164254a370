"""The flow cube: distinct-person flows for every direction, level and filter grouping in one
job, for repeated lookups without rescanning the survey."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.functions.labels import is_usable_label, person_key
from odflow.operators.flows import flow_keys
from odflow.operators.prepare import orient_moves
from odflow.query import FlowQuery
from odflow.schema import REASON

# Demographic groupings the filters allow: none, category, category and caste, caste,
# religion. Grouping set g + 5 adds the reason to grouping g.
GROUPINGS = ((), ("caste_category",), ("caste_category", "caste"), ("caste",), ("religion",))
CUBE_LABELS = ("caste_category", "caste", "religion", "reason")
#: Prepared rows behind one task, which holds up to twenty variants of each at once, some 9 KB in all.
ROWS_PER_TASK = 50_000


def grouping_sets() -> list[tuple[int, tuple[str, ...]]]:
    """(grouping_set, labels) for all ten sets."""
    base = list(enumerate(GROUPINGS))
    return base + [(g + len(GROUPINGS), labels + ("reason",)) for g, labels in base]


def cube_tasks(prepared: DataFrame) -> int:
    """Tasks that a cube of the prepared rows needs so that none holds more than its memory does."""
    usual = int(prepared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, 1 + prepared.count() // ROWS_PER_TASK)


def flow_cube(prepared: DataFrame, tasks: int | None = None) -> DataFrame:
    """Flows for both directions, both levels and all ten grouping sets.

    Labels outside a set are null; a null label inside the set is its own group. Rows with a
    null place key are dropped per level.

    Plan: the oriented rows are reduced to distinct (places, labels, person) combinations, with
    map-side combining, so repeated months and exact copies collapse before any data moves.
    Those rows are then hash-partitioned by person, which puts every row of a person in one
    task; each task expands its rows to the twenty (level, set) variants and removes repeats
    locally, because a person's distinct count in a group is the sum over tasks of the local
    counts. The expanded rows therefore never cross the network: only one partial count per
    group and task is shuffled. The number of these tasks grows with the input, which is counted
    first unless ``tasks`` is given. The distinct rows and the partial counts are shuffled into the
    session's usual number of partitions; ``build_store`` raises that for large surveys. A person's
    rows are few after the first step (bounded by the distinct places and labels of that person), so
    the person partitioning cannot be skewed by repeated rows.
    """
    moves = orient_moves(prepared).select(
        F.col("mem_status").alias("direction"),
        "origin",
        "destination",
        "origin_district",
        "destination_district",
        "caste_category",
        "caste",
        "religion",
        F.col(REASON).alias("reason"),
        person_key().alias("person"),
    )
    # Adaptive execution neither splits nor merges a given number of partitions, so every row of a person
    # stays in one task, and no task expands more rows than its memory holds.
    by_person = moves.dropDuplicates().repartition(tasks or cube_tasks(prepared), "person")
    variants = []
    for level in ("state", "district"):
        if level == "state":
            places = [F.col("origin"), F.col("destination"), F.lit(None).cast("string"), F.lit(None).cast("string")]
            present = F.col("origin").isNotNull() & F.col("destination").isNotNull()
        else:
            places = [F.col("origin_district"), F.col("destination_district"), F.col("origin"), F.col("destination")]
            present = (
                F.col("origin_district").isNotNull()
                & F.col("destination_district").isNotNull()
                & F.col("origin").isNotNull()
                & F.col("destination").isNotNull()
            )
        for g, labels in grouping_sets():
            variant = F.struct(
                F.lit(level).alias("level"),
                F.lit(g).alias("grouping_set"),
                *[
                    (F.col(lab) if lab in labels else F.lit(None).cast("string")).alias(lab)
                    for lab in CUBE_LABELS
                ],
                places[0].alias("origin"),
                places[1].alias("destination"),
                places[2].alias("origin_state"),
                places[3].alias("destination_state"),
            )
            variants.append(F.when(present, variant))
    expanded = (
        by_person.select("direction", "person", F.explode(F.array(*variants)).alias("v"))
        .where(F.col("v").isNotNull())
        .select("direction", "v.*", "person")
    )
    keys = ["direction", "level", "grouping_set", *CUBE_LABELS,
            "origin", "destination", "origin_state", "destination_state"]
    # Partitioned by person already, so this distinct runs within each task.
    local = expanded.dropDuplicates([*keys, "person"])
    return local.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def grouping_set_of(labels: tuple[str, ...]) -> int:
    """The grouping set number whose labels are exactly ``labels`` (order free)."""
    wanted = set(labels)
    for g, labs in grouping_sets():
        if set(labs) == wanted:
            return g
    raise ValueError(f"no grouping set holds exactly {sorted(wanted)}")


def cube_slice(cube: DataFrame, direction: str, level: str, grouping_set: int, **labels: str) -> DataFrame:
    """The flows of one query read back from a cube: one set, with its label values fixed."""
    out = cube.where(
        (F.col("direction") == direction)
        & (F.col("level") == level)
        & (F.col("grouping_set") == grouping_set)
    )
    for name, value in labels.items():
        out = out.where(F.col(name) == F.lit(value))
    return out


def picked_labels(query: FlowQuery) -> dict[str, str]:
    """The labels that a map query filters on, with their values."""
    picked = {"caste": query.caste, "reason": query.reason}
    if query.breakdown != "overall":
        picked[query.breakdown] = query.breakdown_value
    return {name: value for name, value in picked.items() if value}


def holds_query(query: FlowQuery) -> bool:
    """Whether a cube has the query's combination of filters; religion with a caste is not in it."""
    return any(set(labels) == set(picked_labels(query)) for _, labels in grouping_sets())


def label_combinations(prepared: DataFrame) -> DataFrame:
    """The distinct labels of the prepared migrants per direction, from which requests are picked."""
    labels = [F.col(REASON if c == "reason" else c).alias(c) for c in CUBE_LABELS]
    return prepared.select(F.col("mem_status").alias("direction"), *labels).distinct()


def answer_requests(cube: DataFrame, combinations: DataFrame) -> DataFrame:
    """Totals of every request that the labels allow: per direction, level and picked labels, the sum
    of the flow counts and the number of flows, both 0 without flows. Labels not picked are null, and
    null, '' and 'nan' can't be picked."""

    def request(grouping: int, labels: tuple[str, ...]) -> Column:
        values = [(F.col(c) if c in labels else F.lit(None).cast("string")).alias(c) for c in CUBE_LABELS]
        usable = reduce(and_, map(is_usable_label, labels), F.lit(True))
        return F.when(usable, F.struct(F.lit(grouping).alias("grouping_set"), *values))

    picked = F.explode(F.array(*[request(*g) for g in grouping_sets()])).alias("request")
    requests = (
        combinations.select("direction", picked)
        .where("request is not null")
        .select("direction", "request.*")
        .distinct()
        .withColumn("level", F.explode(F.array(F.lit("state"), F.lit("district"))))
    )
    keys = ["direction", "level", "grouping_set", *CUBE_LABELS]
    totals = cube.groupBy(*[F.col(k).alias(f"of_{k}") for k in keys]).agg(
        F.sum("count").alias("total_migrants"), F.count(F.lit(1)).alias("num_flows")
    )
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys])
    return (
        requests.join(totals, same, "left")
        .na.fill(0, ["total_migrants", "num_flows"])
        .select("direction", "level", *CUBE_LABELS, "total_migrants", "num_flows")
    )


def cube_flows(cube: DataFrame, query: FlowQuery) -> DataFrame:
    """The flows of a map query read from a written cube: the grouping set of the query's active
    filters, with their values fixed, as (place keys..., count) of the query's level.

    Raises ``ValueError`` for a filter combination the cube does not hold; see ``holds_query``.
    """
    values = picked_labels(query)
    grouping = grouping_set_of(tuple(values))
    rows = cube_slice(cube, query.direction, query.level, grouping, **values)
    return rows.select(*flow_keys(query.level), "count")
