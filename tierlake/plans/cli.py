"""Command-line entry points of the lake stages (for ``spark-submit`` or ``python -m``).

    bronze  --lake-root PATH (--requests FILE --responses FILE | --url URL --num-requests N)
            [--start-year 2023 --end-year 2025 --seed 42 --max-concurrency 1]
    silver  --source BRONZE_PATH --target SILVER_PATH [--no-register] [--rejects PATH] [--strict]
    gold    --source SILVER_PATH --target GOLD_PATH [--no-register]
    daily   --lake-root PATH (--requests FILE --responses FILE | --url URL --num-requests N)
    stream-silver --bronze BRONZE_PATH --silver SILVER_PATH --checkpoint PATH [--once]
    stream-gold   --silver SILVER_PATH --gold GOLD_PATH --checkpoint PATH [--once]

``--requests``/``--responses`` replay a recorded API log (Parquet tables of
planned calls and answers); ``--url`` calls the API for real.  A live run
draws new random days for each ``--run-date`` (today by default); running a
date again draws the same ones.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.fetch import replay_responses
from tierlake.plans.bronze import bronze_pipeline
from tierlake.plans.gold import gold_pipeline
from tierlake.plans.lake import GOLD_TABLE, SILVER_TABLE, medallion_pipeline
from tierlake.plans.silver import silver_pipeline
from tierlake.sources.http import http_json_source
from tierlake.streaming.gold_stream import start_gold_stream
from tierlake.streaming.silver_stream import start_silver_stream


def _fetched(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.requests and args.responses:
        return replay_responses(spark.read.parquet(args.requests), spark.read.parquet(args.responses))
    if not args.url:
        raise SystemExit("give --requests and --responses, or --url")
    calls = spark.range(args.num_requests).select(F.col("id").alias("request_no"), F.lit(args.url).alias("url"))
    return http_json_source(calls, max_concurrency=args.max_concurrency)


def _day_seed(args: argparse.Namespace) -> int:
    """Live calls are numbered from 0 in every run, so their random days also depend on the run's date."""
    return args.seed + (args.run_date.toordinal() if args.url else 0)


def _add_fetch_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--lake-root", required=True)
    p.add_argument("--requests")
    p.add_argument("--responses")
    p.add_argument("--url")
    p.add_argument("--num-requests", type=int, default=1)
    p.add_argument("--max-concurrency", type=int, default=1)
    p.add_argument("--start-year", type=int, default=2023)
    p.add_argument("--end-year", type=int, default=2025)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today(), help="YYYY-MM-DD, for --url")


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="tierlake", description="Run one stage of the brewery lake.")
    sub = top.add_subparsers(dest="stage", required=True)
    _add_fetch_args(sub.add_parser("bronze", help="fetch and append dated JSON lines"))
    s = sub.add_parser("silver", help="rebuild silver from all of bronze")
    s.add_argument("--source", required=True)
    s.add_argument("--target", required=True)
    s.add_argument("--rejects")
    s.add_argument("--strict", action="store_true", help="fail on the first malformed bronze line")
    s.add_argument("--no-register", action="store_true")
    g = sub.add_parser("gold", help="rebuild gold from silver")
    g.add_argument("--source", required=True)
    g.add_argument("--target", required=True)
    g.add_argument("--no-register", action="store_true")
    _add_fetch_args(sub.add_parser("daily", help="bronze, then silver, then gold"))
    ss = sub.add_parser("stream-silver", help="keep silver current as bronze lines land")
    ss.add_argument("--bronze", required=True)
    ss.add_argument("--silver", required=True)
    ss.add_argument("--checkpoint", required=True)
    ss.add_argument("--once", action="store_true", help="process what has landed, then stop")
    sg = sub.add_parser("stream-gold", help="keep gold current from streaming silver")
    sg.add_argument("--silver", required=True)
    sg.add_argument("--gold", required=True)
    sg.add_argument("--checkpoint", required=True)
    sg.add_argument("--once", action="store_true", help="process what has landed, then stop")
    return top


def bronze_line_stream(spark: SparkSession, bronze_path: str, files_per_batch: int = 1000) -> DataFrame:
    """New bronze lines as a stream of text rows named ``line`` (day folders globbed).

    For a bronze folder appended by batch runs.  A bronze folder written by
    the streaming ingest is a file-sink output: read its root as a stream
    instead, which follows the sink's commit log.  ``files_per_batch`` bounds
    a micro-batch, the first one over a full bronze folder included.
    """
    return (
        spark.readStream.schema("value string")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_batch)
        .text(f"{bronze_path.rstrip('/')}/year=*/month=*/day=*")
        .withColumnRenamed("value", "line")
    )


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tierlake-{args.stage}").getOrCreate()
    if args.stage == "bronze":
        if args.start_year > args.end_year:
            raise SystemExit("--start-year is after --end-year")
        run = bronze_pipeline(
            spark, _fetched(spark, args), args.lake_root,
            start_year=args.start_year, end_year=args.end_year, seed=_day_seed(args),
        )
        print(f"records written: {run.records_written}; failed calls: {run.failed_requests}")
    elif args.stage == "silver":
        silver_pipeline(
            spark, args.source, args.target,
            table=None if args.no_register else SILVER_TABLE,
            rejects_path=args.rejects, mode="FAILFAST" if args.strict else "PERMISSIVE",
        )
    elif args.stage == "gold":
        gold_pipeline(spark, args.source, args.target, table=None if args.no_register else GOLD_TABLE)
    elif args.stage == "stream-silver":
        query = start_silver_stream(
            bronze_line_stream(spark, args.bronze), args.silver, args.checkpoint, available_now=args.once
        )
        query.awaitTermination()
    elif args.stage == "stream-gold":
        start_gold_stream(spark, args.silver, args.gold, args.checkpoint, available_now=args.once).awaitTermination()
    else:
        run = medallion_pipeline(
            spark, _fetched(spark, args), args.lake_root,
            start_year=args.start_year, end_year=args.end_year, seed=_day_seed(args),
        )
        print(f"records written: {run.bronze.records_written}; failed calls: {run.bronze.failed_requests}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
