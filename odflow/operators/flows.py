"""Flow aggregation: exact distinct-person counts per origin-destination pair and the one-hop
sums over them (inflows, outflows, totals, the largest flow).

A flow count is ``count(DISTINCT person)``, the person being the (hh_id, mem_id) struct of
``person_key``, which identifies the same people as the text id but shuffles two longs. Spark
plans the count as a partial aggregation on (keys, person) before the first shuffle, so
repeated rows and months of a person collapse map-side and a heavy pair is spread over many
tasks by the person key; the second shuffle carries one partial count per pair and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.labels import is_usable_label, person_key
from odflow.operators.prepare import check_direction, keep_migrants, orient_moves
from odflow.schema import AWAY_STATE, EMIGRATED, HOME_STATE

# Output key columns of a flow at each level, and the oriented columns they come from.
LEVEL_KEYS = {
    "state": (("origin", "origin"), ("destination", "destination")),
    "district": (
        ("origin", "origin_district"),
        ("origin_state", "origin"),
        ("destination", "destination_district"),
        ("destination_state", "destination"),
    ),
}


def flow_keys(level: str) -> list[str]:
    """Key columns of a flow at ``level``."""
    if level not in LEVEL_KEYS:
        raise ValueError(f"unknown level {level!r}; expected one of {tuple(LEVEL_KEYS)}")
    return [out for out, _ in LEVEL_KEYS[level]]


PERSON = "person"


def level_moves(moves: DataFrame, level: str) -> DataFrame:
    """Oriented moves renamed to the keys of ``level`` with a ``person`` key, rows with a null
    place key dropped. ``moves`` carry ``hh_id`` and ``mem_id`` (or a ready ``person``)."""
    keys = flow_keys(level)
    src = LEVEL_KEYS[level]
    person = F.col(PERSON) if PERSON in moves.columns else person_key()
    taken = {s for _, s in src} | {PERSON, "unique_id"}
    out = moves.select(
        *[c for c in moves.columns if c not in taken],
        *[F.col(s).alias(o) for o, s in src],
        person.alias(PERSON),
    )
    # Plain conditions, unlike dropna, reach the scan and let queries share it.
    return out.where(" and ".join(f"{k} is not null" for k in keys))


def count_flows(moves: DataFrame, level: str = "state", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Exact number of distinct people per observed key combination at ``level``.

    ``moves`` are oriented rows with the person's ``hh_id`` and ``mem_id``. Rows with a null
    place key are dropped; an empty name is a valid key; only observed combinations appear.
    """
    keys = list(extra_keys) + flow_keys(level)
    return (
        level_moves(moves, level)
        .groupBy(*keys)
        .agg(F.count_distinct(PERSON).alias("count"))
    )


def survey_state_moves(
    survey: DataFrame, direction: str | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Oriented state-level moves straight from survey rows, without the crosswalk.

    The home district plays no part at state level, so the crosswalk join is left out.
    """
    df = keep_migrants(survey) if direction is None else survey.where(
        F.col("mem_status") == F.lit(check_direction(direction))
    )
    emigrant = F.col("mem_status") == F.lit(EMIGRATED)
    return df.select(
        F.col("mem_status"),
        *[F.col(c) for c in carry],
        F.when(emigrant, F.col(HOME_STATE)).otherwise(F.col(AWAY_STATE)).alias("origin"),
        F.when(emigrant, F.col(AWAY_STATE)).otherwise(F.col(HOME_STATE)).alias("destination"),
        F.col("hh_id"),
        F.col("mem_id"),
    )


def state_flows(survey: DataFrame, direction: str | None = None) -> DataFrame:
    """Distinct people per (origin, destination) state pair.

    With no ``direction`` both directions are counted in one pass and a ``direction`` column
    leads the output; with one, the output is (origin, destination, count).
    """
    moves = survey_state_moves(survey, direction)
    if direction is None:
        return count_flows(moves, "state", ("mem_status",)).withColumnRenamed(
            "mem_status", "direction"
        )
    return count_flows(moves, "state")


def district_flows(prepared: DataFrame, direction: str = "Emigrated") -> DataFrame:
    """Distinct people per (origin, origin_state, destination, destination_state).

    Starts from prepared migrants, so the home district is the harmonised name; an unmatched
    spelling vanishes here though it counts at state level.
    """
    moves = orient_moves(prepared.where(F.col("mem_status") == F.lit(check_direction(direction))))
    return count_flows(moves, "district")


def approx_state_flows(survey: DataFrame, direction: str = "Emigrated", log_buckets: int = 14) -> DataFrame:
    """State flows with HyperLogLog estimates of the distinct-person count.

    The set of pairs is exact; only the count is estimated, which needs one shuffle of sketches
    instead of the person keys. With 2 to the power of ``log_buckets`` buckets a sketch has a
    relative standard error of about 0.8 percent at 14, and small flows are close to exact.
    """
    moves = level_moves(survey_state_moves(survey, direction), "state")
    person = F.xxhash64(f"{PERSON}.hh_id", f"{PERSON}.mem_id", F.col(f"{PERSON}.mem_id").isNull())
    sketch = F.hll_sketch_agg(person, F.lit(log_buckets))
    return moves.groupBy("origin", "destination").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("count_estimate")
    )


def partner_sums(flows: DataFrame, place: list[str], partner: list[str], list_name: str) -> DataFrame:
    """Per place: ``total_migrants`` = sum of its flow counts and the sorted partner list.

    ``place`` and ``partner`` are the key columns of the grouped end and of the other end. The
    list holds (name[, state], count) structs sorted by name then state in code-point order; it
    is bounded by the number of partner places, not by the number of survey rows.
    """
    names = ["name", "state"][: len(partner)]
    item = F.struct(*[F.col(c).alias(n) for c, n in zip(partner, names)], F.col("count"))
    return flows.groupBy(*place).agg(
        F.sum("count").alias("total_migrants"),
        F.array_sort(F.collect_list(item)).alias(list_name),
    )


def inflows(flows: DataFrame, level: str = "state") -> DataFrame:
    """Per destination: total of incoming flows and the origins with their counts."""
    if level == "state":
        return partner_sums(flows, ["destination"], ["origin"], "origins")
    return partner_sums(
        flows, ["destination", "destination_state"], ["origin", "origin_state"], "origins"
    )


def outflows(flows: DataFrame, level: str = "state") -> DataFrame:
    """Per origin: total of outgoing flows and the destinations with their counts."""
    if level == "state":
        return partner_sums(flows, ["origin"], ["destination"], "destinations")
    return partner_sums(
        flows, ["origin", "origin_state"], ["destination", "destination_state"], "destinations"
    )


def flow_totals(flows: DataFrame) -> DataFrame:
    """One row: the sum of per-flow counts (a person in two flows counts twice) and the number
    of flows; (0, 0) when there are none."""
    return flows.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_migrants"),
        F.count(F.lit(1)).alias("num_flows"),
    )


def with_max_count(flows: DataFrame) -> DataFrame:
    """Put the largest flow count on every flow.

    The maximum is a scalar subquery: a one-row aggregate broadcast to every task, so the flows
    keep their partitioning instead of moving to a single partition.
    """
    return flows.withColumn("max_count", flows.agg(F.max("count")).scalar())


def net_flows(flows: DataFrame, level: str = "state") -> DataFrame:
    """Per place ending any flow: inflow and outflow totals (0 for a side without flows) and the
    net gain, inflow minus outflow. Self-loops add to both sides and cancel in the net."""
    inc = inflows(flows, level).drop("origins").withColumnRenamed("total_migrants", "in_total")
    out = outflows(flows, level).drop("destinations").withColumnRenamed("total_migrants", "out_total")
    if level == "state":
        inc = inc.withColumnRenamed("destination", "place")
        out = out.withColumnRenamed("origin", "place")
        keys = ["place"]
    else:
        inc = inc.withColumnRenamed("destination", "place").withColumnRenamed("destination_state", "place_state")
        out = out.withColumnRenamed("origin", "place").withColumnRenamed("origin_state", "place_state")
        keys = ["place", "place_state"]
    both = inc.join(out, keys, "full")
    i = F.coalesce(F.col("in_total"), F.lit(0)).cast("bigint")
    o = F.coalesce(F.col("out_total"), F.lit(0)).cast("bigint")
    return both.select(*keys, i.alias("in_total"), o.alias("out_total"), (i - o).alias("net"))


def yearly_flows(survey: DataFrame, direction: str = "Emigrated") -> DataFrame:
    """State flows per survey year, from the well-formed month labels only; a person counts once
    per pair and year."""
    from odflow.functions.labels import is_well_formed_month

    dated = survey.where(is_well_formed_month("month_slot")).withColumn(
        "year", F.substring("month_slot", 5, 4).cast("int")
    )
    moves = survey_state_moves(dated, direction, carry=("year",))
    return count_flows(moves, "state", ("year",))


def flow_trend(yearly: DataFrame) -> DataFrame:
    """Per flow and year: its count, the pair's previous observed year and count, and the change.

    The window is partitioned by pair and ordered by year, so each window holds one pair's years
    only; the first year of a pair has null previous values.
    """
    from pyspark.sql import Window

    keys = [c for c in yearly.columns if c not in ("year", "count")]
    w = Window.partitionBy(*keys).orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_count = F.lag("count").over(w)
    return yearly.select(
        *keys,
        "year",
        "count",
        prev_year.alias("previous_year"),
        prev_count.alias("previous_count"),
        (F.col("count") - prev_count).alias("change"),
    )


def top_flows(flows: DataFrame, k: int = 10, include_self_loops: bool = False) -> DataFrame:
    """The ``k`` largest flows with their rank; ties go by the key columns in code-point order.

    A top-k report: Spark keeps at most ``k`` rows per task before merging, so no task holds more.
    Self-loops (same origin and destination name) are left out unless asked for.
    """
    from pyspark.sql import Window

    keys = [c for c in flows.columns if c != "count"]
    if not include_self_loops:
        flows = flows.where(F.col("origin") != F.col("destination"))
    order = [F.col("count").desc(), *[F.col(c).asc() for c in keys]]
    top = flows.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def caste_routes(survey: DataFrame) -> DataFrame:
    """Emigrants of each caste per route, against what the habits of their whole state would give.

    ``expected`` is the number of the caste's emigrants from the origin times the share of all the
    origin's emigrants who go to the destination; a ``ratio`` above 1 shows a route that the caste prefers.
    Rows without a usable caste are left out. All four counts of people come from one pass over the survey.
    """
    moves = level_moves(survey_state_moves(survey.where(is_usable_label("caste")), EMIGRATED, ("caste",)), "state")
    origin, caste, destination = (F.col(c) for c in ("origin", "caste", "destination"))
    counts = moves.groupingSets(
        [[origin, caste, destination], [origin, caste], [origin, destination], [origin]], origin, caste, destination
    ).agg(F.count_distinct(PERSON).alias("count"))

    def people(condition: str, *keys: str):
        return F.max(F.when(F.expr(condition), F.col("count"))).over(Window.partitionBy(*keys))

    of_caste = people("destination is null", "origin", "caste")
    to_destination = people("caste is null", "origin", "destination")
    of_origin = people("caste is null and destination is null", "origin")
    expected = of_caste * to_destination / of_origin
    return (
        counts.withColumn("expected", expected)
        .where("caste is not null and destination is not null")
        .select("origin", "caste", "destination", "count", "expected", (F.col("count") / F.col("expected")).alias("ratio"))
    )
