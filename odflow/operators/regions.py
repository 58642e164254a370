"""Migration regions around the districts that people move to, and flows compared with a gravity model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions.labels import person_key
from odflow.operators.chains import follow_to_end
from odflow.operators.flows import state_flows
from odflow.operators.places import locate_flows
from odflow.schema import AWAY_DISTRICT, AWAY_STATE, EMIGRATED, HOME_DISTRICT, HOME_STATE
from odflow.session import written


def district_code_flows(survey: DataFrame, crosswalk: DataFrame, districts: DataFrame) -> DataFrame:
    """Distinct emigrants between standard districts: ``origin`` and ``destination`` codes and ``count``.

    Spellings at both ends are looked up in the crosswalk of their state. Moves within a district and
    moves with an unknown end are left out.
    """
    named = districts.select("district_code", "state_code", F.col("district_name").alias("matched_district"))
    spellings = crosswalk.join(named, ["state_code", "matched_district"]).select("state_code", "district", "district_code").distinct()
    home = spellings.select("state_code", F.col("district").alias(HOME_DISTRICT), F.col("district_code").alias("origin"))
    away = (
        spellings.join(districts.select("state_code", "state_name").distinct(), "state_code")
        .select(
            F.col("state_name").alias(AWAY_STATE),
            F.col("district").alias(AWAY_DISTRICT),
            F.col("district_code").alias("destination"),
        )
        .distinct()
    )
    moves = (
        survey.where(F.col("mem_status") == EMIGRATED)
        .select(person_key().alias("person"), "state_code", HOME_DISTRICT, AWAY_STATE, AWAY_DISTRICT)
        .distinct()
    )
    return (
        moves.join(home, ["state_code", HOME_DISTRICT])
        .join(away, [AWAY_STATE, AWAY_DISTRICT])
        .where("origin != destination")
        .groupBy("origin", "destination")
        .agg(F.count_distinct("person").alias("count"))
    )


def migration_regions(survey: DataFrame, crosswalk: DataFrame, districts: DataFrame) -> DataFrame:
    """Group all districts around centres: ``district_code``, ``inflow``, ``follows``, ``centre``, ``steps``.

    A district follows the destination of its largest flow if more people move there than to itself.
    Among equal flows the destination with the larger inflow counts, then the smaller code. Districts
    that follow none are centres. As the inflow grows with every step, no chain runs in a circle.
    """
    flows = written(district_code_flows(survey, crosswalk, districts), "district-flows")
    into = flows.groupBy(F.col("destination").alias("district_code")).agg(F.sum("count").alias("inflow"))
    inflows = districts.select("district_code").join(into, "district_code", "left").na.fill(0, ["inflow"])
    there = inflows.select(F.col("district_code").alias("destination"), F.col("inflow").alias("inflow_there"))
    largest = F.max(F.struct("count", "inflow_there", (-F.col("destination")).alias("minus_code"))).alias("largest")
    targets = flows.join(there, "destination").groupBy(F.col("origin").alias("district_code")).agg(largest)
    follows = F.when(F.col("largest.inflow_there") > F.col("inflow"), -F.col("largest.minus_code"))
    pointed = written(
        inflows.join(targets, "district_code", "left").select("district_code", "inflow", follows.alias("follows")), "districts"
    )
    ends = follow_to_end(pointed.select(F.col("district_code").alias("id"), F.col("follows").alias("next")))
    return pointed.join(ends.withColumnRenamed("id", "district_code"), "district_code").select(
        "district_code", "inflow", "follows", F.col("end").alias("centre"), F.col("steps").cast("int").alias("steps")
    )


#: What a gravity model explains a flow by.
FACTORS = ("origin_residents", "destination_residents", "distance")


def expected_flows(survey: DataFrame, points: DataFrame) -> DataFrame:
    """Emigrant state flows with the count that a gravity model expects, and the ratio of both.

    The logarithm of a flow's count is fitted by least squares to those of both states' residents and
    their distance. Only flows between located states at different points, both with residents, take
    part. The tasks work out the means and covariances; the three factors' weights are solved from them,
    with the shortest solution where factors depend on each other, which expects the same counts.
    """
    people = survey.where(F.col(HOME_STATE).isNotNull()).select(HOME_STATE, person_key().alias("person")).distinct()
    residents = written(people.groupBy(HOME_STATE).agg(F.count(F.lit(1)).alias("residents")), "residents")
    located = locate_flows(state_flows(survey, EMIGRATED), points)
    for end in ("origin", "destination"):
        located = located.join(residents.select(F.col(HOME_STATE).alias(end), F.col("residents").alias(f"{end}_residents")), end)
    distance = F.hypot(F.col("origin_lat") - F.col("dest_lat"), F.col("origin_lon") - F.col("dest_lon"))
    flows = written(
        located.withColumn("distance", distance).where("distance > 0").select("origin", "destination", "count", *FACTORS),
        "fitted-flows",
    )
    logs = {name: F.log(name) for name in (*FACTORS, "count")}
    covariances = {(a, b): F.covar_pop(logs[a], logs[b]).alias(f"{a}_{b}") for a in FACTORS for b in logs}
    sums = flows.agg(*covariances.values(), *(F.avg(x).alias(name) for name, x in logs.items())).first()
    expected = F.lit(None).cast("double")
    if sums["count"] is not None:
        among = np.array([[sums[f"{a}_{b}"] for b in FACTORS] for a in FACTORS])
        weights = np.linalg.pinv(among, rcond=1e-10, hermitian=True) @ [sums[f"{a}_count"] for a in FACTORS]
        fitted = sum(((logs[name] - sums[name]) * float(w) for name, w in zip(FACTORS, weights, strict=True)), F.lit(sums["count"]))
        expected = F.exp(fitted)
    return flows.withColumn("expected", expected).select(
        "origin", "destination", "count", "distance", "expected", (F.col("count") / F.col("expected")).alias("ratio")
    )
