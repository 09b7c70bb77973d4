"""Command line: run one report or job over a tables folder.

    python -m retentio monthly_kpis /data/tables --output /data/out/monthly --format parquet
    python -m retentio dashboard_view /data/tables --distributor GDO CEO --month ENERO --search vida

The report names are the functions of ``retentio.plans``; each reads the
tables in the given folder (``<folder>/<table>.parquet``). Reports on a selection of calls
take the filter options; without any they show an example selection.
"""

from __future__ import annotations

import argparse
import inspect

from retentio.operators.filters import FilterSpec
from retentio.plans import analyses, audits, changes, loads, reports, views
from retentio.session import build_session

MODULES = (reports, audits, loads, analyses, changes, views)

LISTS = {"month": "months", "distributor": "distributors", "insurer": "insurers", "channel": "channels", "desk": "desks",
         "status": "statuses", "classification": "classifications"}


def chosen_filter(args: argparse.Namespace) -> FilterSpec | None:
    """The selection of calls that the options ask for, None without any."""
    lists = {name: tuple(getattr(args, option) or ()) for option, name in LISTS.items()}
    spec = FilterSpec(args.date_from, args.date_to, search=args.search, **lists)
    return None if spec == FilterSpec() else spec


def runnable() -> dict:
    """Report and job functions taking (spark, tables folder), by name."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__ \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    jobs = runnable()
    parser = argparse.ArgumentParser(prog="retentio", description=__doc__.split("\n\n")[0])
    parser.add_argument("report", choices=sorted(jobs))
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="show", choices=["show", "parquet", "csv", "json"])
    parser.add_argument("--master", help="Spark master, if not the one that spark-submit or the settings name")
    parser.add_argument("--from", dest="date_from", metavar="DATE", help="first call date; calls without a date always count")
    parser.add_argument("--to", dest="date_to", metavar="DATE", help="last call date")
    parser.add_argument("--search", help="text in contract, seller, product or reason")
    for option in LISTS:
        parser.add_argument(f"--{option}", nargs="+")
    args = parser.parse_args(argv)
    spec = chosen_filter(args)
    if spec and "spec" not in inspect.signature(jobs[args.report]).parameters:
        parser.error(f"{args.report} takes no filter options")
    spark = build_session(args.master, f"retentio-{args.report}")
    df = jobs[args.report](spark, args.tables, **({"spec": spec} if spec else {}))
    if args.format == "show" or not args.output:
        df.show(50, truncate=False)
    else:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.output)


if __name__ == "__main__":
    main()
