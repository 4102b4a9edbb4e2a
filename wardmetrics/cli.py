"""Command line: run one stage of the refresh, all of them, or the CSV export of the measures."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardmetrics.measures.export import write_measures_csv
from wardmetrics.plans.build import MEASURES
from wardmetrics.plans.refresh import STAGES, Refresh
from wardmetrics.plans.warehouse import MARTS, JobFailedError, Warehouse
from wardmetrics.rules import DEFAULT_RULES, Rules
from wardmetrics.sources.code_lists import standard_code_lists

logger = logging.getLogger(__name__)

_COMMANDS_REQUIRING_CSV = ("refresh", "load", "reconcile")


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="wardmetrics", description=__doc__)
    parser.add_argument("command", choices=("refresh", *STAGES, "export"))
    parser.add_argument("--target", required=True, help="the warehouse folder")
    parser.add_argument(
        "--csv-dir",
        help=f"the CSV extract; needed by {', '.join(_COMMANDS_REQUIRING_CSV)}",
    )
    parser.add_argument(
        "--code-lists", help="a CSV or Parquet code-list table (default: built in)"
    )
    parser.add_argument(
        "--prefix", default="", help="put before each catalog namespace"
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop on a failed data check"
    )
    parser.add_argument(
        "--window-days",
        type=int,
        default=DEFAULT_RULES.readmission_window_days,
        help="the readmission window (default: %(default)s)",
    )
    args = parser.parse_args(argv)
    if args.command in _COMMANDS_REQUIRING_CSV and args.csv_dir is None:
        parser.error(f"{args.command} needs --csv-dir")
    return args


def _code_lists(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return standard_code_lists(spark)
    if path.endswith(".csv"):
        return spark.read.csv(
            path, header=True, escape='"', multiLine=True, mode="FAILFAST"
        )
    return spark.read.parquet(path)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.target, args.prefix)
    if args.command == "export":
        path = f"{warehouse.root}/reports/{MEASURES.name}.csv"
        write_measures_csv(warehouse[MARTS][MEASURES.name], path)
        logger.info("Wrote %s", path)
        return
    rules = Rules(readmission_window_days=args.window_days)
    code_lists_df = _code_lists(spark, args.code_lists)
    refresh = Refresh(args.csv_dir, warehouse, code_lists_df, rules, args.strict)
    if args.command == "refresh":
        refresh.run()
        refresh.outputs().show(truncate=False)
    else:
        refresh.run_stage(args.command).show(truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a data check or reconciliation fails, else 0."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardmetrics").setLevel(logging.INFO)
    try:
        _run(
            SparkSession.builder.appName(f"wardmetrics {args.command}").getOrCreate(),
            args,
        )
    except JobFailedError as exc:
        logger.error("%s", exc)
        return 1
    return 0
