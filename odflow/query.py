"""The parameters of one map query."""

from __future__ import annotations

from dataclasses import dataclass

from odflow.schema import DIRECTIONS

LEVELS = ("state", "district")
BREAKDOWNS = ("overall", "caste_category", "religion")


@dataclass(frozen=True)
class FlowQuery:
    """Direction, geographic level and optional filters of a flow query.

    An empty or absent filter value means no filter; filters combine with AND; the caste filter
    applies under any breakdown. Unknown directions, levels or breakdowns raise ``ValueError``.
    """

    direction: str = "Emigrated"
    level: str = "state"
    breakdown: str = "overall"
    breakdown_value: str | None = None
    caste: str | None = None
    reason: str | None = None

    def __post_init__(self) -> None:
        if self.direction not in DIRECTIONS:
            raise ValueError(f"unknown direction {self.direction!r}; expected one of {DIRECTIONS}")
        if self.level not in LEVELS:
            raise ValueError(f"unknown level {self.level!r}; expected one of {LEVELS}")
        if self.breakdown not in BREAKDOWNS:
            raise ValueError(f"unknown breakdown {self.breakdown!r}; expected one of {BREAKDOWNS}")

    @property
    def active_filters(self) -> list[tuple[str, str]]:
        """(caption, value) of each active filter in display order: breakdown, caste, reason."""
        out = []
        if self.breakdown != "overall" and self.breakdown_value:
            out.append((self.breakdown.replace("_", " "), self.breakdown_value))
        if self.caste:
            out.append(("Caste", self.caste))
        if self.reason:
            out.append(("Reason", self.reason))
        return out
