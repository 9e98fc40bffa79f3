"""Command line: ``python -m tally list``,
``python -m tally run JOB DATA_DIR [--param NAME=VALUE ...] [--out FOLDER] [--show N]``,
``python -m tally stream TOTALS SOURCE TABLE CHECKPOINT [--continuous]`` and
``python -m tally compact TOTALS TABLE``.

``run`` builds the job over the Parquet tables in DATA_DIR and either writes the result as Parquet
to ``--out`` (a new folder) or prints its first rows.  ``--param`` overrides a report parameter
(for example ``--param year=2013``); the value is converted to the parameter's type.  The job
``salary_survey_report`` takes the survey's CSV file in place of DATA_DIR.  Cluster
settings (master, memory, the shared ``spark.checkpoint.dir``) come from ``spark-submit`` or
``spark-defaults.conf``.

``stream`` keeps one of the running totals (``product_quantity_totals``, ``salesperson_sales_totals`` or
``territory_daily_sales``) over the Parquet files arriving under SOURCE: once over what is there
(default), or continuously.  ``compact`` writes the current totals as one snapshot.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import typing

from pyspark.sql import SparkSession

from tally import batch, jobs, streaming
from tally.plans import orders, panel, persons, production, products, purchasing, reviews, sales, staff, survey

PLAN_MODULES = [products, purchasing, sales, orders, persons, staff, production, reviews, panel, survey]

# Functions of the jobs module that take DataFrames, not a data folder.
STEPS = ("upsert_panel_batches", "renew_product_sales", "write_order_changes")


def describe(name: str, fn) -> str:
    """First docstring line of the job, or of the plan function it runs."""
    doc = inspect.getdoc(fn)
    for module in PLAN_MODULES:
        if not doc and hasattr(module, name):
            doc = inspect.getdoc(getattr(module, name))
    return (doc or "").split("\n")[0]


def catalogue() -> dict:
    found = {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == "tally.jobs" and not name.startswith("_") and name not in STEPS
    }
    found["business_report_batch"] = batch.business_report_batch
    found["reporting_tables_load"] = batch.reporting_tables_load
    found["salary_survey_report"] = batch.salary_survey_report
    return found


STREAMS = {
    "product_quantity_totals": (streaming.start_product_quantity_totals, ["product_id"]),
    "salesperson_sales_totals": (streaming.start_salesperson_sales_totals, ["salesperson_id", "order_year"]),
    "territory_daily_sales": (streaming.start_territory_daily_sales, ["order_date", "territory_id"]),
}


def parameters(fn, pairs: list[str]) -> dict:
    """``NAME=VALUE`` strings as keyword arguments of the parameters' declared types."""
    types = typing.get_type_hints(fn)
    known = list(inspect.signature(fn).parameters)[2:]
    convert = {
        bool: lambda text: text.lower() in ("1", "true", "yes"),
        int: int,
        float: float,
        dt.date: dt.date.fromisoformat,
    }
    out = {}
    for pair in pairs:
        name, _, text = pair.partition("=")
        if name not in known:
            raise SystemExit(f"unknown parameter {name!r}; known: {known}")
        # "date | None" names two types; the one that has a conversion decides.
        kinds = [convert[t] for t in (types[name], *typing.get_args(types[name])) if t in convert]
        out[name] = kinds[0](text) if kinds else text
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tally")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--param", action="append", default=[], help="report parameter NAME=VALUE")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    stream = sub.add_parser("stream", help="keep running totals over arriving files")
    stream.add_argument("totals", choices=sorted(STREAMS))
    stream.add_argument("source")
    stream.add_argument("table")
    stream.add_argument("checkpoint")
    stream.add_argument("--continuous", action="store_true", help="keep running (one micro-batch a minute)")
    compact = sub.add_parser("compact", help="write the current totals as one snapshot")
    compact.add_argument("totals", choices=sorted(STREAMS))
    compact.add_argument("table")
    args = parser.parse_args(argv)

    if args.command in ("stream", "compact"):
        logging.basicConfig(level=logging.INFO, format="%(name)s: %(message)s")
        spark = SparkSession.builder.appName(f"tally {args.totals}").getOrCreate()
        start, keys = STREAMS[args.totals]
        if args.command == "stream":
            start(spark, args.source, args.table, args.checkpoint, available_now=not args.continuous).awaitTermination()
        else:
            print(streaming.compact_totals(spark, args.table, keys))
        return
    jobs_by_name = catalogue()
    if args.command == "list":
        for name in sorted(jobs_by_name):
            print(f"{name:40s} {describe(name, jobs_by_name[name])}")
        return
    logging.basicConfig(level=logging.INFO, format="%(name)s: %(message)s")
    job = jobs_by_name[args.job]
    kwargs = parameters(job, args.param)
    spark = SparkSession.builder.appName(f"tally {args.job}").getOrCreate()
    result = job(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
