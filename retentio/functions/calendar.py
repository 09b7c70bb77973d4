"""Month expressions: effective month, calendar ordinal and short labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentio.rules import DEFAULT_RULES, Rules


def _names(rules: Rules) -> Column:
    return F.array(*[F.lit(m) for m in rules.month_names])


def month_name_of(date_col, rules: Rules = DEFAULT_RULES) -> Column:
    """Upper-case Spanish month name of a date; NULL for a NULL date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    # Guarded explicitly: element_at over a literal array with a NULL index
    # is not reliably NULL after constant folding.
    return F.when(d.isNotNull(), F.element_at(_names(rules), F.month(d)))


def effective_month(month_key="month_key", executed_on="executed_on", rules: Rules = DEFAULT_RULES) -> Column:
    """Typed month key, else the month of the call date, else ``SIN MES``."""
    mk = F.col(month_key) if isinstance(month_key, str) else month_key
    return F.coalesce(mk, month_name_of(executed_on, rules), F.lit(rules.no_month))


def month_number(month, rules: Rules = DEFAULT_RULES) -> Column:
    """Calendar ordinal 1-12 of a month name; 99 for any other label."""
    m = F.col(month) if isinstance(month, str) else month
    pos = F.array_position(_names(rules), m).cast("int")
    return F.when(pos > 0, pos).otherwise(F.lit(rules.other_month_no))


def short_month(month, rules: Rules = DEFAULT_RULES) -> Column:
    """Chart label: ``Ene`` .. ``Dic``, ``Sin mes``; other labels unchanged."""
    m = F.col(month) if isinstance(month, str) else month
    pos = F.array_position(_names(rules), m).cast("int")
    shorts = F.array(*[F.lit(s) for s in rules.month_short])
    return (F.when(pos > 0, F.element_at(shorts, pos))
            .when(m == F.lit(rules.no_month), F.lit(rules.no_month_short))
            .otherwise(m))


def with_effective_month(df, rules: Rules = DEFAULT_RULES, name: str = "month", number: str = "month_no"):
    """Add the effective month and its ordinal to a fact frame."""
    return df.withColumn(name, effective_month(rules=rules)).withColumn(number, month_number(name, rules))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
