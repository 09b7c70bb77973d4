"""The report filter: dimension lists, execution-date range and text search.

``FilterSpec`` is an immutable description of what a report user selected.
``predicate()`` turns it into one boolean ``Column``; applying it with
``DataFrame.filter`` lets Catalyst push the key comparisons and date bounds
into the Parquet scan (row-group statistics, partition pruning on
``distributor_key``).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.calendar import effective_month
from retentio.functions.outcomes import override_in_scope
from retentio.functions.text import norm_filter_value, trim_text
from retentio.rules import DEFAULT_RULES, Rules

# Dimension name -> the fact column its list is compared with.
DIMENSION_COLUMNS = {
    "month": None,  # effective month, an expression
    "distributor": "distributor_key",
    "insurer": "insurer_key",
    "channel": "channel_key",
    "desk": "desk_key",
    "status": "status_key",
    "classification": "classification_key",
}

_LIST_FIELDS = {
    "month": "months",
    "distributor": "distributors",
    "insurer": "insurers",
    "channel": "channels",
    "desk": "desks",
    "status": "statuses",
    "classification": "classifications",
}


def _date(v):
    if v is None or isinstance(v, _dt.date):
        return v
    return _dt.date.fromisoformat(str(v).strip())


def normalized_values(values) -> tuple[str, ...]:
    """List values trimmed and upper-cased, blanks dropped."""
    return tuple(v for v in (norm_filter_value(x) for x in (values or ()) if x is not None) if v)


_values = normalized_values


def like_pattern(search: str) -> str:
    """``%q%`` for ILIKE, with backslashes made literal; ``%`` and ``_`` stay wildcards."""
    return "%" + search.replace("\\", "\\\\") + "%"


@dataclass(frozen=True)
class FilterSpec:
    """What a report user selected; every part is optional."""

    date_from: _dt.date | str | None = None
    date_to: _dt.date | str | None = None
    months: tuple[str, ...] = ()
    distributors: tuple[str, ...] = ()
    insurers: tuple[str, ...] = ()
    channels: tuple[str, ...] = ()
    desks: tuple[str, ...] = ()
    statuses: tuple[str, ...] = ()
    classifications: tuple[str, ...] = ()
    search: str | None = None

    def normalized(self, rules: Rules = DEFAULT_RULES) -> "FilterSpec":
        """Lists trimmed and upper-cased, blanks dropped; classification keeps only known values."""
        search = trim_text(self.search or "")
        return FilterSpec(
            date_from=_date(self.date_from),
            date_to=_date(self.date_to),
            months=_values(self.months),
            distributors=_values(self.distributors),
            insurers=_values(self.insurers),
            channels=_values(self.channels),
            desks=_values(self.desks),
            statuses=_values(self.statuses),
            classifications=tuple(v for v in _values(self.classifications) if v in rules.classification_values),
            search=search or None,
        )

    def without(self, dimension: str) -> "FilterSpec":
        """The same filter with one dimension's list removed."""
        return replace(self, **{_LIST_FIELDS[dimension]: ()})

    def override_in_scope(self, rules: Rules = DEFAULT_RULES) -> bool:
        return override_in_scope(self.distributors, rules)

    def predicate(self, rules: Rules = DEFAULT_RULES) -> Column:
        """One boolean column combining every active part (AND across parts, OR within a list)."""
        spec = self.normalized(rules)
        parts: list[Column] = []
        if not spec.months:  # a month list switches the date bounds off
            parts.extend(date_range_conditions(spec.date_from, spec.date_to))
        if spec.months:
            parts.append(effective_month(rules=rules).isin(list(spec.months)))
        for dim, col in DIMENSION_COLUMNS.items():
            values = getattr(spec, _LIST_FIELDS[dim])
            if col is not None and values:
                parts.append(F.col(col).isin(list(values)))
        if spec.search:
            parts.append(text_condition(spec.search))
        return _and_all(parts)


def _and_all(parts: list[Column]) -> Column:
    if not parts:
        return F.lit(True)
    # No outer coalesce: a plain conjunction keeps each part pushable to the
    # scan, and a NULL outcome is dropped by ``filter`` like false.
    out = parts[0]
    for p in parts[1:]:
        out = out & p
    return out


def date_range_conditions(date_from, date_to) -> list[Column]:
    """Inclusive bounds on ``executed_on``; a row without a date always passes."""
    d = F.col("executed_on")
    out = []
    if date_from is not None:
        out.append(d.isNull() | (d >= F.lit(_date(date_from))))
    if date_to is not None:
        out.append(d.isNull() | (d <= F.lit(_date(date_to))))
    return out


def text_condition(search: str) -> Column:
    """Case-insensitive ``%q%`` match on contract, seller, product or reason."""
    pattern = F.lit(like_pattern(search))
    tests = [F.coalesce(F.ilike(F.col(c), pattern), F.lit(False)) for c in ("contract", "seller", "product", "reason")]
    return tests[0] | tests[1] | tests[2] | tests[3]


def filter_dimensions(df: DataFrame, months=(), distributors=(), insurers=(), channels=(), desks=(),
                      statuses=(), classifications=(), rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep rows matching every non-empty list (values trimmed, upper-cased)."""
    spec = FilterSpec(months=tuple(months), distributors=tuple(distributors), insurers=tuple(insurers),
                      channels=tuple(channels), desks=tuple(desks), statuses=tuple(statuses))
    spec = spec.normalized(rules)
    classes = _values(classifications)
    parts = []
    if spec.months:
        parts.append(effective_month(rules=rules).isin(list(spec.months)))
    for dim, col in DIMENSION_COLUMNS.items():
        values = classes if dim == "classification" else getattr(spec, _LIST_FIELDS[dim])
        if col is not None and values:
            parts.append(F.col(col).isin(list(values)))
    return df.filter(_and_all(parts))


def filter_date_range(df: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Keep rows within optional inclusive bounds on ``executed_on``; NULL dates pass."""
    return df.filter(_and_all(date_range_conditions(date_from, date_to)))


def filter_text(df: DataFrame, search: str | None) -> DataFrame:
    """Keep rows whose contract, seller, product or reason contains the search text."""
    q = trim_text(search or "")
    return df.filter(text_condition(q)) if q else df


def apply_filters(df: DataFrame, spec: FilterSpec | None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply the full report filter as the reports combine it."""
    return df if spec is None else df.filter(spec.predicate(rules))
