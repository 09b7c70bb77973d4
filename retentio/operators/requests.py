"""Monthly KPIs for many saved filters at once, from one scan of the facts.

Users save report filters. Running one report for each would scan the facts as often as there are requests. Instead the
requests are turned into an index: for every filter field, which requests let a value pass. The facts are first counted by
what the index can tell apart, that is, values that no request names fall together, and dates by the stretches between the
requests' bounds. Only these few cells are looked up and counted for each request that lets them pass.

The requests themselves are a small table that people type; they are read on the driver, up to ``MAX_REQUESTS``.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.calendar import effective_month, month_number
from retentio.functions.outcomes import eligible_under
from retentio.operators.filters import FilterSpec, text_condition
from retentio.operators.kpis import COUNT_COLUMNS, kpi_measures, with_rate
from retentio.rules import DEFAULT_RULES, Rules

MAX_REQUESTS = 5_000
LISTS = {"month": "months", "distributor_key": "distributors", "insurer_key": "insurers", "channel_key": "channels",
         "desk_key": "desks", "status_key": "statuses", "classification_key": "classifications"}
IDS = "array<bigint>"


def saved_specs(requests: DataFrame, rules: Rules = DEFAULT_RULES) -> dict[int, FilterSpec]:
    """The saved requests as normalized filters, by request id."""
    rows = requests.limit(MAX_REQUESTS + 1).collect()
    if len(rows) > MAX_REQUESTS:
        raise ValueError(f"more than {MAX_REQUESTS} saved requests; run them in several jobs")
    return {r.request_id: FilterSpec(r.from_date, r.to_date, search=r.search, **{
        name: tuple(r[name] or ()) for name in LISTS.values()}).normalized(rules) for r in rows}


def _lookup(key: Column, index: dict[str, list[int]], default: Iterable[int]) -> Column:
    """Ids that the index holds for a key, or those for keys that it does not name."""
    if index:  # as JSON, a large index is one literal of the plan
        found = F.try_element_at(F.from_json(F.lit(json.dumps(index)), f"map<string, {IDS}>"), key.cast("string"))
        return F.coalesce(found, _ids(default))
    return _ids(default)


def _ids(ids: Iterable[int]) -> Column:
    return F.from_json(F.lit(json.dumps(sorted(ids))), IDS)


def _date_stretch(bounds: list[dt.date]) -> Column:
    """How many bounds a call date has reached; -1 without a date."""
    reached = [F.when(F.col("executed_on") >= F.lit(b), 1).otherwise(0) for b in bounds]
    return F.when(F.col("executed_on").isNull(), -1).otherwise(sum(reached, F.lit(0))).cast("int")


def saved_report_kpis(facts: DataFrame, requests: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The monthly KPI table of every saved request: one row per request and effective month with calls.

    Each request's own distributor list decides whether the insurer override applies to it.
    """
    specs = saved_specs(requests, rules)
    dated = {i: s for i, s in specs.items() if not s.months}  # a month list switches the date bounds off
    bounds = sorted({b for s in dated.values() for b in (
        s.date_from, s.date_to + dt.timedelta(days=1) if s.date_to else None) if b})
    searches = sorted({s.search for s in specs.values() if s.search})

    def passing(test: Callable[[FilterSpec], bool]) -> list[int]:
        return [i for i, s in specs.items() if test(s)]

    # Values that matter to the measures stay apart even where no request names them.
    counted = {"desk_key": (rules.inbound, rules.outbound), "status_key": rules.eligible_statuses,
               "insurer_key": rules.override_insurers}
    named = {c: {v for s in specs.values() for v in getattr(s, name)} for c, name in LISTS.items()}
    columns = {c: F.when(F.col(c).isin(sorted(named[c].union(counted.get(c, ())))), F.col(c))
               for c in LISTS if c != "month"}
    found = F.array_compact(F.array(*[F.when(text_condition(q), F.lit(q)) for q in searches])) if searches else F.array()
    cells = facts.select(effective_month(rules=rules).alias("month"), *[v.alias(k) for k, v in columns.items()],
                         _date_stretch(bounds).alias("stretch"), found.cast("array<string>").alias("found"))
    cells = cells.groupBy(*cells.columns).agg(F.count(F.lit(1)).alias("calls"))

    pass_by = [_lookup(F.col(c), {v: passing(lambda s: not getattr(s, name) or v in getattr(s, name)) for v in named[c]},
                       passing(lambda s: not getattr(s, name))) for c, name in LISTS.items()]
    starts = dict(enumerate([dt.date.min, *bounds]))
    pass_by.append(_lookup(F.col("stretch"), {str(k): passing(lambda s: bool(s.months) or (
        (not s.date_from or day >= s.date_from) and (not s.date_to or day <= s.date_to))) for k, day in starts.items()}, specs))
    by_text = F.flatten(F.transform("found", lambda q: _lookup(q, {t: passing(lambda s: s.search == t) for t in searches}, ())))
    pass_by.append(F.concat(_ids(passing(lambda s: not s.search)), by_text))
    ids = pass_by[0]
    for more in pass_by[1:]:
        ids = F.array_intersect(ids, more)

    scope = F.col("request_id").isin(passing(lambda s: s.override_in_scope(rules)))
    out = (cells.select("*", F.explode(ids).alias("request_id")).groupBy("request_id", "month")
                .agg(*kpi_measures(eligible_under(scope, rules=rules), rules, weight="calls")))
    return with_rate(out.withColumn("month_no", month_number("month", rules))).select(
        "request_id", "month", "month_no", *COUNT_COLUMNS, "rate")
