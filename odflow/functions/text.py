"""Marker and summary texts of the map, built with Spark string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def thousands(n: Column | str) -> Column:
    """An integer with comma thousands separators: 1234 -> '1,234'."""
    return F.format_number(_c(n), 0)


def partner_text(partners: Column | str, side: str, with_state: bool = False) -> Column:
    """'From X: 1,234' (side 'From') or 'To X: 1,234' per partner, joined by '<br>'.

    Partners are structs with ``name`` and ``count`` (and ``state`` for districts, shown as
    'X (State)'), already in display order.
    """

    def line(p: Column) -> Column:
        name = F.concat(p["name"], F.lit(" ("), p["state"], F.lit(")")) if with_state else p["name"]
        return F.concat(F.lit(f"{side} "), name, F.lit(": "), thousands(p["count"]))

    return F.array_join(F.transform(_c(partners), line), "<br>")


def place_text(
    title: Column,
    in_total: Column | str,
    inflows: Column | str,
    out_total: Column | str,
    outflows: Column | str,
    with_state: bool = False,
) -> Column:
    """A place marker's label: its title, then an inflow block and an outflow block where present.

    ``title`` is the already formatted heading, such as '<b>name</b>'.
    """
    inflow_block = F.when(
        _c(inflows).isNotNull(),
        F.concat(
            F.lit("<br><b>Inflows:</b> "),
            thousands(in_total),
            F.lit(" migrants<br>"),
            partner_text(inflows, "From", with_state),
        ),
    ).otherwise(F.lit(""))
    both = F.when(_c(inflows).isNotNull() & _c(outflows).isNotNull(), F.lit("<br>")).otherwise(
        F.lit("")
    )
    outflow_block = F.when(
        _c(outflows).isNotNull(),
        F.concat(
            F.lit("<br><b>Outflows:</b> "),
            thousands(out_total),
            F.lit(" migrants<br>"),
            partner_text(outflows, "To", with_state),
        ),
    ).otherwise(F.lit(""))
    return F.concat(title, F.lit("<br>"), inflow_block, both, outflow_block)


def summary_text(
    total_migrants: Column | str,
    num_flows: Column | str,
    direction: str,
    level: str,
    filters: list[tuple[str, str]] = (),
) -> Column:
    """'Showing emigrated patterns at state level. Total unique migrants: T across F migration
    flows. ' followed by 'Filters: ' and the active filters joined by ', ' when there are any.

    ``filters`` holds (caption, value) pairs in display order.
    """
    head = F.concat(
        F.lit(f"Showing {direction.lower()} patterns at {level} level. Total unique migrants: "),
        thousands(total_migrants),
        F.lit(" across "),
        thousands(num_flows),
        F.lit(" migration flows. "),
    )
    if not filters:
        return head
    active = ", ".join(f"{caption}: {value}" for caption, value in filters)
    return F.concat(head, F.lit(f"Filters: {active}"))
