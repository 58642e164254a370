"""Person identifiers, label hygiene and survey-month parsing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December, as survey labels spell them.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Well-formed survey month label: capitalised abbreviation, one space, four-digit year.
WELL_FORMED_MONTH = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}\z"
# Lenient form: the same abbreviations in any letter case.
LENIENT_MONTH = r"^([A-Za-z]{3}) ([0-9]{4})\z"

# Label texts that mean "no value".
MISSING_TEXTS = ("", "nan")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def person_id(hh_id: Column | str = "hh_id", mem_id: Column | str = "mem_id") -> Column:
    """Household id as text, '_', member id as text; a null part is written 'nan'.

    The separator keeps (1, 11) apart from (11, 1), and a null part still yields an id.
    """
    return F.concat(
        F.coalesce(_c(hh_id).cast("string"), F.lit("nan")),
        F.lit("_"),
        F.coalesce(_c(mem_id).cast("string"), F.lit("nan")),
    )


def person_key(hh_id: Column | str = "hh_id", mem_id: Column | str = "mem_id") -> Column:
    """The person as a (household, member) struct, for distinct counting.

    Grouping treats a null part as a value of its own, so two rows are the same person under
    this key exactly when their ``person_id`` texts are equal (decimal text never reads 'nan'
    and holds no '_'), but no text is built per row and the shuffled key is two longs.
    """
    return F.struct(_c(hh_id).alias("hh_id"), _c(mem_id).alias("mem_id"))


def is_usable_label(c: Column | str) -> Column:
    """True for a label that is neither null, '' nor 'nan'."""
    col = _c(c)
    return col.isNotNull() & ~col.isin(*MISSING_TEXTS)


def is_missing_month(c: Column | str = "month_slot") -> Column:
    """True for a month label that is null, '' or 'nan'."""
    col = _c(c)
    return col.isNull() | col.isin(*MISSING_TEXTS)


def is_well_formed_month(c: Column | str = "month_slot") -> Column:
    """True for a label such as 'Jan 2024'; false for null and every other spelling."""
    return F.coalesce(_c(c).rlike(WELL_FORMED_MONTH), F.lit(False))


def parse_month(c: Column | str = "month_slot", strict: bool = True) -> Column:
    """'Jan 2024' (month abbreviation in any case) to 2024-01-01.

    Lenient mode gives null for anything that does not parse. Strict mode raises, naming the
    label, for a non-parsing label other than null, '' and 'nan', which give null.
    """
    col = _c(c)
    abbrev = F.regexp_extract(col, LENIENT_MONTH, 1)
    year = F.regexp_extract(col, LENIENT_MONTH, 2)
    month_no = F.array_position(
        F.array(*[F.lit(m.lower()) for m in MONTH_ABBREVIATIONS]), F.lower(abbrev)
    )
    parsed = F.when(
        col.rlike(LENIENT_MONTH) & (month_no > 0),
        F.make_date(year.cast("int"), month_no.cast("int"), F.lit(1)),
    )
    if not strict:
        return parsed
    return F.when(is_missing_month(col), F.lit(None).cast("date")).otherwise(
        F.coalesce(
            parsed,
            F.raise_error(F.concat(F.lit("unparseable survey month label: '"), col, F.lit("'"))).cast(
                "date"
            ),
        )
    )


def month_labels(first_year: int, last_year: int) -> list[str]:
    """All well-formed labels of the given years, in calendar order."""
    return [f"{m} {y}" for y in range(first_year, last_year + 1) for m in MONTH_ABBREVIATIONS]
