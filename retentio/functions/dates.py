"""Date repair and coercion expressions for hand-typed spreadsheet cells.

``repair_date`` applies the main feed's cascade, first applicable step wins:

1. NULL or blank: no date.
2. A numeric cell strictly between the serial bounds: days since 1899-12-30.
3. ``d/MMyyyy`` (the second slash missing): that date.
4. ``a/b/y`` or ``a-b-y``: a two-digit year gets ``20``, a three-digit year
   becomes the repair year; day ``a`` and month ``b`` unless ``b > 12`` and
   ``a <= 12``, then month first.
5. Text starting ``yyyy-MM-dd``: that date.
6. Anything else (``N/A``, free text, other numbers): no date.

A date that does not exist (31 February, month 13) gives NULL at any step.
Everything is a native expression, so the cascade runs inside whole-stage
codegen with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentio.functions.text import strip_ws
from retentio.rules import DEFAULT_RULES, Rules

COMPACT = r"^(\d{1,2})/(\d{2})(\d{4})$"
PARTS = r"^(\d{1,2})[/-](\d{1,2})[/-](\d{2,4})$"
ISO_PREFIX = r"^(\d{4})-(\d{2})-(\d{2})"
# yyyy-MM-dd, optionally followed by a space or T and a time of day.
ISO_DATE_TIME = r"^(\d{4}-\d{2}-\d{2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"
SLASHED_FULL_YEAR = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
SHORT_YEAR = r"^(\d{1,2})[/-](\d{1,2})[/-](\d{3})$"
# Text that looks like a date: digits, a slash or dash, digits (anywhere in the cell).
DATE_LIKE = r"\d{1,4}[\t\n\x{0B}\f\r\x{85}\p{Z}\x{FEFF}]*[/-][\t\n\x{0B}\f\r\x{85}\p{Z}\x{FEFF}]*\d{1,2}"


def make_date(year: Column, month: Column, day: Column) -> Column:
    """Date from text parts, NULL when the calendar date does not exist."""
    text = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def _group(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx)


def serial_date(s: Column, is_number: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Day-serial date of a numeric cell (``s`` already trimmed) inside the serial bounds, else NULL."""
    num = s.try_cast("double")
    low, high = rules.serial_bounds
    inside = F.coalesce(is_number, F.lit(False)) & (num > low) & (num < high)
    return F.when(inside, F.date_add(F.lit(rules.serial_epoch).cast("date"), F.floor(num).cast("int")))


def repair_trimmed(s: Column, is_number: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The repair cascade over an already trimmed cell (see module docstring)."""
    a, b, y = _group(s, PARTS, 1), _group(s, PARTS, 2), _group(s, PARTS, 3)
    year = (F.when(F.length(y) == 2, F.concat(F.lit("20"), y))
            .when(F.length(y) == 3, F.lit(str(rules.repair_year)))
            .otherwise(y))
    swap = (b.try_cast("int") > 12) & (a.try_cast("int") <= 12)
    parts_date = make_date(year, F.when(swap, a).otherwise(b), F.when(swap, b).otherwise(a))
    compact_date = make_date(_group(s, COMPACT, 3), _group(s, COMPACT, 2), _group(s, COMPACT, 1))
    iso_date = make_date(_group(s, ISO_PREFIX, 1), _group(s, ISO_PREFIX, 2), _group(s, ISO_PREFIX, 3))
    serial = serial_date(s, is_number, rules)
    return (F.when(F.coalesce(s == F.lit(""), F.lit(True)), F.lit(None).cast("date"))
            .when(serial.isNotNull(), serial)
            .when(s.rlike(COMPACT), compact_date)
            .when(s.rlike(PARTS), parts_date)
            .when(s.rlike(ISO_PREFIX), iso_date)
            .otherwise(F.lit(None).cast("date")))


def repair_date(raw, is_number=None, rules: Rules = DEFAULT_RULES) -> Column:
    """Date of a main-feed cell by the repair cascade (see module docstring).

    Frames that repair several cells should trim them in a projection first
    and call ``repair_trimmed`` (as ``with_repaired_dates`` does), so the trim
    runs once per cell and generated code stays small.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    flag = F.lit(False) if is_number is None else (F.col(is_number) if isinstance(is_number, str) else is_number)
    return repair_trimmed(strip_ws(raw), flag, rules)


def with_repaired_dates(df, cells: dict[str, tuple[str, str]], rules: Rules = DEFAULT_RULES, keep_trimmed: bool = False):
    """Add date columns ``{out: (raw cell, numeric flag)}``, trimming each cell once in its own projection."""
    trimmed = {raw: f"_t_{raw}" for raw, _ in cells.values()}
    staged = df.withColumns({t: strip_ws(raw) for raw, t in trimmed.items()})
    out = staged.withColumns({name: repair_trimmed(F.col(trimmed[raw]), F.col(flag), rules)
                              for name, (raw, flag) in cells.items()})
    return out if keep_trimmed else out.drop(*trimmed.values())


def coerce_date(raw) -> Column:
    """Correction-sheet date: ``yyyy-MM-dd`` with an optional time, else NULL."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    s = strip_ws(raw)
    return F.when(s.rlike(ISO_DATE_TIME), F.try_to_date(_group(s, ISO_DATE_TIME, 1), "yyyy-MM-dd"))


def short_year_fix(s: Column) -> Column:
    """Suggested ``dd/MM/y0yy`` for an ``a/b/yyy`` value, else NULL."""
    a, b, y = _group(s, SHORT_YEAR, 1), _group(s, SHORT_YEAR, 2), _group(s, SHORT_YEAR, 3)
    fixed = F.concat(F.lpad(a, 2, "0"), F.lit("/"), F.lpad(b, 2, "0"), F.lit("/"),
                     F.substring(y, 1, 1), F.lit("0"), F.substring(y, 2, 2))
    return F.when(s.rlike(SHORT_YEAR), fixed)
