"""People followed through the panel: who emigrates, who does so again, and how long moves last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.labels import is_usable_label, is_well_formed_month, parse_month, person_id, person_key
from odflow.operators.prepare import harmonize_districts
from odflow.schema import AWAY_STATE, DIRECTIONS, EMIGRATED, HOME_STATE

RATED_LABELS = ("caste_category", "caste", "religion")


def place_retention(survey: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per home place and year: the emigrants of the year before, how many of them emigrate again from
    there, and their share.

    Places are states and standard districts. Years without any survey row are left out. Each person
    counts once per place and year, by a grouping with map-side combining instead of a self-join.
    """
    dated = survey.where(is_well_formed_month()).withColumn("year", F.substring("month_slot", 5, 4).cast("int"))
    emigrants = harmonize_districts(dated.where(F.col("mem_status") == EMIGRATED), mapping)

    def place(level: str, name: str) -> Column:
        return F.struct(F.lit(level).alias("level"), F.col("state").alias("state"), F.col(name).alias("place"))

    places = F.array(place("state", "state"), place("district", "matched_district"))
    # An emigrant of one year is looked for in that year, and is one of the year before for the next.
    seen = F.array(
        F.struct(F.col("year").alias("year"), F.lit(False).alias("before")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(True).alias("before")),
    )
    per_person = (
        emigrants.select(F.explode(places).alias("at"), "year", person_key().alias("person"))
        .where("at.place is not null")
        .select("at.*", F.explode(seen).alias("seen"), "person")
        .groupBy("level", "state", "place", "seen.year", "person")
        .agg(F.bool_or("seen.before").alias("before"), F.bool_or(~F.col("seen.before")).alias("now"))
        .where("before")
    )
    counts = per_person.groupBy("level", "state", "place", "year").agg(
        F.count(F.lit(1)).alias("previous"), F.count_if("now").alias("again")
    )
    surveyed = dated.select("year").distinct()
    return counts.join(surveyed, "year", "left_semi").select(
        "level", "state", "place", "year", "previous", "again", (F.col("again") / F.col("previous")).alias("share")
    )


def migration_spells(survey: DataFrame) -> DataFrame:
    """Unbroken stretches of visits that show a person in the same move.

    A visit is a month with any row of the person. A spell ends at the first visit without the move;
    months without a visit don't end it. ``ended`` says whether the person was visited afterwards.
    Repeated rows collapse first, so a window holds one person's months and moves.
    """
    emigrated = F.col("mem_status") == EMIGRATED
    ends = F.struct(
        F.col("mem_status").alias("direction"),
        F.when(emigrated, F.col(HOME_STATE)).otherwise(F.col(AWAY_STATE)).alias("origin"),
        F.when(emigrated, F.col(AWAY_STATE)).otherwise(F.col(HOME_STATE)).alias("destination"),
    )
    moves = F.col("mem_status").isin(*DIRECTIONS) & F.col(HOME_STATE).isNotNull() & F.col(AWAY_STATE).isNotNull()
    rows = (
        survey.where(is_well_formed_month())
        .select("hh_id", "mem_id", parse_month(strict=False).alias("month"), F.when(moves, ends).alias("move"))
        .distinct()
    )
    person = ["hh_id", "mem_id"]
    visits = rows.withColumn("visit", F.dense_rank().over(Window.partitionBy(*person).orderBy("month"))).withColumn(
        "last_visit", F.max("visit").over(Window.partitionBy(*person))
    )
    in_move = F.row_number().over(Window.partitionBy(*person, "move").orderBy("month"))
    return (
        visits.where("move is not null")
        .withColumn("spell", F.col("visit") - in_move)
        .groupBy(*person, "move", "spell")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).alias("visits"),
            (F.max("visit") < F.max("last_visit")).alias("ended"),
        )
        .select(person_id().alias("person"), "move.*", "first_month", "last_month", "visits", "ended")
    )


def emigration_rates(survey: DataFrame) -> DataFrame:
    """Per home state and group of people: how many there are, how many of them emigrate, their share,
    and that share relative to the whole state's.

    Groups are the state as a whole (breakdown 'overall') and every usable caste category, caste and
    religion. A person whose label changes counts in each group. Rows are dealt out by person once,
    so both the repeats of the panel and the expansion into groups stay within a task; only the
    groups' counts move again.
    """
    people = survey.select(
        "state", person_key().alias("person"), *RATED_LABELS, (F.col("mem_status") == EMIGRATED).alias("emigrated")
    ).repartition("person")
    labelled = people.groupBy("state", "person", *RATED_LABELS).agg(F.bool_or("emigrated").alias("emigrated"))

    def group(breakdown: str, value: Column) -> Column:
        return F.struct(F.lit(breakdown).alias("breakdown"), value.alias("value"))

    groups = F.array(group("overall", F.lit(None).cast("string")), *(group(c, F.col(c)) for c in RATED_LABELS))
    counts = (
        labelled.select("state", "person", "emigrated", F.explode(groups).alias("group"))
        .select("state", "person", "emigrated", "group.*")
        .where((F.col("breakdown") == "overall") | is_usable_label("value"))
        .groupBy("state", "breakdown", "value", "person")
        .agg(F.bool_or("emigrated").alias("emigrated"))
        .groupBy("state", "breakdown", "value")
        .agg(F.count(F.lit(1)).alias("people"), F.count_if("emigrated").alias("emigrants"))
        .withColumn("rate", F.col("emigrants") / F.col("people"))
    )
    whole_state = F.max(F.when(F.col("breakdown") == "overall", F.col("rate"))).over(Window.partitionBy("state"))
    return counts.withColumn("relative", F.when(whole_state > 0, F.col("rate") / whole_state))


def panel_attrition(survey: DataFrame) -> DataFrame:
    """People seen per state, wave and status, by when they are seen again.

    A wave is a third of a year, from January, May or September on. ``stayed`` are seen in the next wave,
    ``returned`` only in a later one, and ``lost`` never again, whatever their state or status is then.
    The latest wave is left out, since nobody can be seen after it. A person's rows of one wave are
    combined before the waves are put in order, so repeated rows count once.
    """
    month = parse_month(strict=False)
    wave = F.year(month) * 3 + F.floor((F.month(month) - 1) / 4).cast("int")
    visits = (
        survey.where(is_well_formed_month())
        .select(person_key().alias("person"), wave.alias("number"), F.struct("state", "mem_status").alias("seen_as"))
        .groupBy("person", "number")
        .agg(F.collect_set("seen_as").alias("seen_as"))
    )
    later = F.lead("number").over(Window.partitionBy("person").orderBy("number")) - F.col("number")
    counts = (
        visits.withColumn("later", later)
        .select("number", "later", F.explode("seen_as").alias("seen_as"))
        .groupBy("seen_as.state", "number", "seen_as.mem_status")
        .agg(
            F.count(F.lit(1)).alias("seen"),
            F.count_if(F.col("later") == 1).alias("stayed"),
            F.count_if(F.col("later") > 1).alias("returned"),
            F.count_if(F.col("later").isNull()).alias("lost"),
        )
    )
    # The counts are few: one row per state, wave and status.
    latest = F.max("number").over(Window.partitionBy(F.lit(0)))
    first_day = F.make_date(F.expr("number div 3").cast("int"), F.col("number") % 3 * 4 + 1, F.lit(1))
    return (
        counts.withColumn("latest", latest)
        .where("number < latest")
        .select("state", first_day.alias("wave"), "mem_status", "seen", "stayed", "returned", "lost")
    )
