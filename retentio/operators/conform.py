"""Conforming the main feed: sheet rows in, typed fact rows out.

Each operator is a narrow ``DataFrame -> DataFrame`` transform made of
native column expressions, so the whole conform chain fuses into one
whole-stage-codegen stage with no shuffle and no Python worker.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio import schema as S
from retentio.functions.calendar import month_name_of
from retentio.functions.dates import repair_trimmed, with_repaired_dates
from retentio.functions.text import clean_cell, is_blank, key_of_trimmed, norm_key, strip_ws
from retentio.rules import DEFAULT_RULES, Rules

# A year cell must read entirely as a decimal number: optional sign, digits, optional fraction.
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def all_cells_blank(cells=S.MAIN_FEED_CELLS) -> Column:
    """True when every listed cell is NULL or only Unicode whitespace."""
    return reduce(lambda a, b: a & b, [is_blank(c) for c in cells])


def drop_blank_rows(rows: DataFrame) -> DataFrame:
    """Drop sheet rows whose twenty cells are all blank; every other row stays as read."""
    return rows.filter(~all_cells_blank())


def clean_text(rows: DataFrame) -> DataFrame:
    """Trim the twenty cells (Unicode whitespace), blank as NULL; lineage and flags unchanged."""
    return rows.withColumns({c: clean_cell(c) for c in S.MAIN_FEED_CELLS})


def key_columns(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """The seven grouping keys of a sheet row, without the month fallback."""
    return {key: norm_key(src) for key, src in S.KEY_SOURCES}


def normalize_keys(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lineage plus the seven keys: trimmed, upper-cased, whitespace collapsed, blank as NULL."""
    keys = key_columns(rules)
    return rows.select("source_file", "source_row", *[keys[k].alias(k) for k in S.KEY_COLUMNS])


DATE_CELLS = {"executed_on": ("executed_raw", "executed_is_number"), "sold_on": ("sold_on_raw", "sold_is_number")}


def repair_dates(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lineage plus ``executed_on`` and ``sold_on`` by the repair cascade."""
    return with_repaired_dates(rows, DATE_CELLS, rules).select("source_file", "source_row", "executed_on", "sold_on")


def year_of_cell(cell="year_raw", rules: Rules = DEFAULT_RULES) -> Column:
    """Typed year as an integer, truncated toward zero, kept only inside the accepted years."""
    s = strip_ws(cell)
    num = F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))
    low, high = rules.accepted_years
    # Truncation lands in [low, high] exactly when the number lies in [low, high + 1).
    return F.when((num >= low) & (num < high + 1), F.floor(num).cast("int")).cast("int")


def bound_years(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lineage plus ``report_year``."""
    return rows.select("source_file", "source_row", year_of_cell("year_raw", rules).alias("report_year"))


def conform_feed(rows: DataFrame, rules: Rules = DEFAULT_RULES, loaded_at: Column | None = None) -> DataFrame:
    """Sheet rows to fact rows: drop blanks, clean cells, repair dates, bound years, derive keys.

    Each cell is trimmed once in its own projection; the cleaned cell, its
    key and the date repair all read the trimmed text. ``base_raw`` falls
    back to the execution cell as read; ``month_key`` falls back to the month
    of the repaired execution date.
    """
    kept = drop_blank_rows(rows)
    trimmed = kept.withColumns({f"_t_{c}": strip_ws(c) for c in S.MAIN_FEED_CELLS})
    dated = trimmed.withColumns({
        name: repair_trimmed(F.col(f"_t_{raw}"), F.col(flag), rules) for name, (raw, flag) in DATE_CELLS.items()})

    def clean(c: str) -> Column:
        return F.nullif(F.col(f"_t_{c}"), F.lit(""))

    keys = {key: key_of_trimmed(f"_t_{src}") for key, src in S.KEY_SOURCES}
    keys["month_key"] = F.coalesce(keys["month_key"], month_name_of(F.col("executed_on"), rules))
    cols = {
        "source_file": F.col("source_file"),
        "source_row": F.col("source_row"),
        **{c: clean(c) for c in ("distributor", "insurer", "intake_medium", "contract", "locality", "agent",
                                 "channel", "product", "contact_type", "status", "sub_type", "reason")},
        "executed_on": F.col("executed_on"),
        "base_raw": F.coalesce(clean("base_raw"), F.col("executed_raw")),
        "sold_on": F.col("sold_on"),
        "sold_on_raw": F.col("_t_sold_on_raw"),
        "seller": clean("seller"),
        "month_label": clean("month_label"),
        "desk": clean("desk"),
        "report_year": year_of_cell("_t_year_raw", rules),
        "classification": clean("classification"),
        **{k: keys[k] for k in S.KEY_COLUMNS},
        "loaded_at": F.current_timestamp() if loaded_at is None else loaded_at,
    }
    return dated.select(*[v.alias(k) for k, v in cols.items()])
