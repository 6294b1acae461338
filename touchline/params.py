"""Run parameters of the path jobs, validated before any data is read.

A report run is described by one advertiser project, a report window
``[start, finish)`` given as calendar days, the goals that count as
conversions, the platforms whose hits are used, an optional product section
and an optional lookback day from which earlier touches may still feed a path.
All bounds are turned into epoch milliseconds on the Python side, so the
filters that reach Spark are plain long literals that Parquet can push down.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

# Goal id that marks a hit without a goal (a transit touch).
TRANSIT_GOAL = -1

# Separator between the steps of a rendered path or timeline.
STEP_SEPARATOR = "=>"

# The lookback day used by the chain job when none is given.
DEFAULT_LOOKBACK = "2019-07-01"

_ISO_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_day(text: str) -> date:
    """Parse a strict ``yyyy-MM-dd`` calendar day; impossible days fail."""
    if not isinstance(text, str) or not _ISO_DAY.match(text.strip()):
        raise ValueError(f"not a yyyy-MM-dd day: {text!r}")
    try:
        return date.fromisoformat(text.strip())
    except ValueError as exc:
        raise ValueError(f"impossible day: {text!r}") from exc


def day_start_ms(day: str | date, tz: str = "UTC") -> int:
    """Epoch milliseconds of local midnight starting ``day`` in time zone ``tz``."""
    d = parse_day(day) if isinstance(day, str) else day
    local = datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(tz))
    return int(local.timestamp()) * 1000


def next_day(day: str) -> str:
    return (parse_day(day) + timedelta(days=1)).isoformat()


def month_bounds(month: str) -> tuple[str, str]:
    """First day of ``yyyy-MM`` and first day of the following month."""
    first = parse_day(f"{month}-01")
    nxt = date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    return first.isoformat(), nxt.isoformat()


@dataclass(frozen=True)
class PathParams:
    """Parameters of one chain or outcome report run.

    ``product=None`` keeps every product section; ``lookback_start=None``
    turns the lookback off so journeys only see the report window.
    """

    project_id: int
    start: str
    finish: str
    goals: tuple[int, ...]
    sources: tuple[str, ...]
    product: str | None = None
    lookback_start: str | None = DEFAULT_LOOKBACK
    tz: str = "UTC"

    def __post_init__(self) -> None:
        object.__setattr__(self, "goals", tuple(int(g) for g in self.goals))
        object.__setattr__(self, "sources", tuple(self.sources))
        if self.product is not None and (self.product == "" or self.product == "null"):
            object.__setattr__(self, "product", None)
        s, f = parse_day(self.start), parse_day(self.finish)
        if not s < f:
            raise ValueError(f"start {self.start} is not before finish {self.finish}")
        if not self.goals:
            raise ValueError("at least one target goal is needed")
        if TRANSIT_GOAL in self.goals:
            raise ValueError("goal -1 marks transit hits and cannot be a target")
        if not self.sources:
            raise ValueError("at least one source platform is needed")
        if self.lookback_start is not None and parse_day(self.lookback_start) > s:
            raise ValueError(f"lookback {self.lookback_start} is after start {self.start}")
        ZoneInfo(self.tz)

    @property
    def start_ms(self) -> int:
        return day_start_ms(self.start, self.tz)

    @property
    def finish_ms(self) -> int:
        return day_start_ms(self.finish, self.tz)

    @property
    def lookback_ms(self) -> int | None:
        return None if self.lookback_start is None else day_start_ms(self.lookback_start, self.tz)

    @property
    def run_name(self) -> str:
        """Name of the run's output folder: project, days, product and goals."""
        product = "null" if self.product is None else self.product
        goals = ";".join(str(g) for g in self.goals)
        return f"{self.project_id}_{self.start}_{self.finish}_{product}_{goals}"

    def with_(self, **changes) -> "PathParams":
        return replace(self, **changes)


# Parameters of the chain job as it is usually run: project 2, goal 5, the two
# ad and web platforms plus mobile, March 2025, lookback from 2019-07-01.
CHAIN_DEFAULTS = dict(
    project_id=2,
    start="2025-03-01",
    finish="2025-04-01",
    goals=(5,),
    sources=("adriver", "bq", "seizmik"),
    product=None,
    lookback_start=DEFAULT_LOOKBACK,
)

# Parameters of the outcome job: the same window, ad and BigQuery hits only.
OUTCOME_DEFAULTS = dict(
    project_id=2,
    start="2025-03-01",
    finish="2025-04-01",
    goals=(5,),
    sources=("adriver", "bq"),
    product=None,
    lookback_start=None,
)


def chain_params(**overrides) -> PathParams:
    return PathParams(**{**CHAIN_DEFAULTS, **overrides})


def outcome_params(**overrides) -> PathParams:
    return PathParams(**{**OUTCOME_DEFAULTS, **overrides})
