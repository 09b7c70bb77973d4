"""Call-outcome expressions: retention flags, override and insurer family."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentio.functions.text import norm_filter_value
from retentio.rules import DEFAULT_RULES, Rules


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in(col: Column, values: Sequence[str]) -> Column:
    """Never-NULL membership test."""
    return F.coalesce(col.isin(list(values)), F.lit(False))


def is_retained(status_key="status_key", rules: Rules = DEFAULT_RULES) -> Column:
    return _in(_c(status_key), rules.retained_statuses)


def is_eligible(status_key="status_key", rules: Rules = DEFAULT_RULES) -> Column:
    return _in(_c(status_key), rules.eligible_statuses)


def override_in_scope(distributors: Sequence[str] | None, rules: Rules = DEFAULT_RULES) -> bool:
    """The override applies when the distributor filter is exactly the override distributor."""
    values = [v for v in (norm_filter_value(d) for d in (distributors or ())) if v]
    return len(values) == 1 and values[0] == rules.override_distributor


def overridden(insurer_key="insurer_key", rules: Rules = DEFAULT_RULES) -> Column:
    """True for rows whose insurer the override makes ineligible; a NULL insurer is not."""
    return _in(_c(insurer_key), rules.override_insurers)


def eligible_under(scope, status_key="status_key", insurer_key="insurer_key",
                   rules: Rules = DEFAULT_RULES) -> Column:
    """Eligibility with the override; ``scope`` is a bool or a per-row boolean Column."""
    base = is_eligible(status_key, rules)
    if isinstance(scope, bool):
        return base & ~overridden(insurer_key, rules) if scope else base
    return base & ~(F.coalesce(scope, F.lit(False)) & overridden(insurer_key, rules))


def insurer_family(insurer_key="insurer_key", rules: Rules = DEFAULT_RULES) -> Column:
    """One of eight families by ordered, case-insensitive substring rules."""
    k = F.upper(_c(insurer_key))
    expr = None
    for family, needles in rules.insurer_family_rules:
        cond = None
        for needle in needles:
            test = F.coalesce(k.contains(needle), F.lit(False))
            cond = test if cond is None else cond | test
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    no_data = k.isNull() | k.isin(list(rules.insurer_no_data))
    return expr.when(no_data, F.lit(rules.no_data)).otherwise(F.lit(rules.other_family))


def retention_rate(retained: Column, eligible: Column) -> Column:
    """Retained over eligible in percent, rounded half up to one decimal; 0 without eligible."""
    r, e = retained.cast("double"), eligible.cast("double")
    return F.when(e > 0, F.floor(r / e * 1000.0 + 0.5) / 10.0).otherwise(F.lit(0.0)).cast("double")


def percent(part: Column, whole: Column) -> Column:
    """Unrounded percentage; 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")) * 100.0, F.lit(0.0))
