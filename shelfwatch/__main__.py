"""Command line: run a report, the daily refresh or a record load.

    python -m shelfwatch list
    python -m shelfwatch report sugar_tax_spread --tables /data/shelf [--out /out/spread] [--format parquet]
    python -m shelfwatch refresh --tables /data/shelf --history /lake/price_history --export /lake/cube
    python -m shelfwatch ingest --tables /data/shelf --history /lake/price_history

``--tables`` is the folder holding the input tables. Without ``--out`` a report is printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shelfwatch import jobs


def report_names() -> list[str]:
    """Every job that takes only a session and a tables folder."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if len(params) >= 2 and all(p.default is not inspect.Parameter.empty for p in params[2:]):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwatch", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out")
    rep.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    ref = sub.add_parser("refresh", help="pages to history to export")
    ref.add_argument("--tables", required=True)
    ref.add_argument("--history", required=True)
    ref.add_argument("--export", required=True)
    ref.add_argument("--runs", help="comma-separated run ids (default: all runs in the pages)")
    ing = sub.add_parser("ingest", help="append raw records to the history exactly once")
    ing.add_argument("--tables", required=True)
    ing.add_argument("--history", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names()))
        return
    spark = SparkSession.builder.appName(f"shelfwatch-{args.command}").getOrCreate()
    if args.command == "report":
        df = getattr(jobs, args.name)(spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").format(args.format).save(args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "refresh":
        from shelfwatch.plans.refresh import daily_refresh
        from shelfwatch.sources import tables as TB
        runs = [int(r) for r in args.runs.split(",")] if args.runs else None
        out = daily_refresh(spark, TB.read_page_captures(spark, args.tables), TB.read_retailers(spark, args.tables),
                            args.history, args.export, runs)
        out.show(1000, truncate=False)
    elif args.command == "ingest":
        from shelfwatch.plans.ingest import ingest_records, ingest_summary
        from shelfwatch.sources import tables as TB
        result = ingest_records(spark, TB.read_raw_records(spark, args.tables), args.history)
        ingest_summary(spark, result).show()


if __name__ == "__main__":
    main()
