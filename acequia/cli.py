"""Command-line interface. Exit codes: 0 success, 1 failed quality gate or suite, 2 bad arguments or missing input."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.operators.checks import QualityError, raise_on_failure
from acequia.plans import (
    daily_facts,
    dashboards,
    quality,
    refresh,
    reports,
    samples,
    staging,
)
from acequia.runtime import build_session, checkpoint_df
from acequia.sources.csv_files import read_csv
from acequia.sources.warehouse import Warehouse
from acequia.sources.web_service import PagedService

log = logging.getLogger(__name__)

API_TOKEN_ENV_VAR = "ACEQUIA_API_TOKEN"


def _build_sources(args: argparse.Namespace) -> dict[str, staging.Source]:
    if args.require_api and not (args.api_url or args.responses):
        raise argparse.ArgumentError(
            None, "--require-api needs --api-url or --responses"
        )
    token = os.environ.get(API_TOKEN_ENV_VAR)
    service = PagedService(
        args.api_url, args.page_size, args.select, args.where, args.order, token
    )
    live_source = staging.LiveService(service, args.require_api)
    return {
        "stg_old": staging.CsvFiles(args.registry),
        "stg_api": (
            staging.RecordedService(args.responses, args.require_api)
            if args.responses
            else live_source
        ),
        "stg_new": staging.CsvFiles(args.samples),
    }


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> samples.Catalog:
    return spark.read.parquet(args.catalog) if args.catalog else rules.DEPARTMENTS


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage, clean, validate and publish the data. An interrupted refresh resumes where it stopped."""
    warehouse = Warehouse(spark, args.root)
    pipeline = refresh.RefreshPipeline(
        warehouse,
        _build_sources(args),
        args.as_of,
        _load_catalog(spark, args),
        args.strict,
    )
    pipeline.run(args.stop_after, args.restart)
    refresh.get_table_sizes(warehouse.snapshot()).show(truncate=False)


def _facts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage, clean, validate, and load the day's providers and facts into the fact model."""
    warehouse = Warehouse(spark, args.root)
    summary_df = daily_facts.refresh_facts(
        warehouse,
        _build_sources(args),
        args.as_of,
        _load_catalog(spark, args),
        args.suite,
    )
    summary_df.show(truncate=False)
    if uncommitted_count := summary_df.filter("not committed").count():
        raise QualityError({"tables_not_loaded": uncommitted_count})


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the quality gate on a warehouse's clean tables."""
    metrics_df = quality.compute_warehouse_gate_metrics(
        Warehouse(spark, args.root).snapshot(), args.as_of, thorough=True
    )
    metrics_df.orderBy("metric").show(truncate=False)
    raise_on_failure(metrics_df)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the quality gate, then export dimensions and views as plainly named Parquet folders for other tools."""
    dashboards.export(
        Warehouse(spark, args.root),
        args.output,
        args.as_of,
        args.names or dashboards.EXPORTED_TABLES,
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile a CSV file or folder and export every section as CSV."""
    profile = reports.TableProfile(
        checkpoint_df(read_csv(spark, args.csv).drop("file_id", "record_no"))
    )
    sections = (
        profile.structure()
        | profile.contents()
        | profile.distributions()
        | profile.correlations()
    )
    reports.export_profile(sections, args.report_dir)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job on a folder of Parquet tables."""
    job_params = inspect.signature(args.job).parameters
    options = {
        name: value
        for name in ("root", "as_of", "report_dir", "every")
        if (value := getattr(args, name))
    }
    if unsupported := options.keys() - job_params.keys():
        raise argparse.ArgumentError(
            None, f"{args.job.__name__} does not take {', '.join(sorted(unsupported))}"
        )
    if "as_of" in job_params:
        # Use current_date() for long-running streams so the run date is not fixed at startup.
        options.setdefault("as_of", F.current_date() if args.every else date.today())
    result_df = args.job(spark, args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _job(name: str):
    try:
        return pkgutil.resolve_name(f"acequia.{name}")
    except (AttributeError, ImportError) as error:
        raise argparse.ArgumentTypeError(f"no job {name}") from error


def _build_warehouse_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", dest="root", required=True, help="folder of the warehouse"
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="run date (default: today)",
    )
    return parser


def _build_source_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--registry", required=True, help="CSV file or folder of the provider registry"
    )
    parser.add_argument(
        "--samples", required=True, help="CSV file or folder of water samples"
    )
    api_group = parser.add_mutually_exclusive_group()
    api_group.add_argument(
        "--api-url",
        default="",
        help=f"the web service; its token is in ${API_TOKEN_ENV_VAR}",
    )
    api_group.add_argument(
        "--responses", help="Parquet table of the web service's recorded answers"
    )
    parser.add_argument(
        "--require-api",
        action="store_true",
        help="stop, keeping the old rows, if a pull fails",
    )
    parser.add_argument(
        "--page-size",
        type=int,
        default=PagedService.page_size,
        help="records per request",
    )
    for clause in ("select", "where", "order"):
        parser.add_argument(f"--{clause}", help=f"sent to the web service as ${clause}")
    parser.add_argument(
        "--catalog", help="Parquet table of accepted departments (default: Colombia's)"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="acequia", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    subparser = add_command(
        "refresh", _refresh, _build_warehouse_parser(), _build_source_parser()
    )
    subparser.add_argument(
        "--strict", action="store_true", help="publish the canonical provider table"
    )
    subparser.add_argument(
        "--stop-after",
        choices=refresh.STAGES,
        help="leave the later stages for the next run",
    )
    subparser.add_argument(
        "--restart", action="store_true", help="do not continue an unfinished run"
    )

    subparser = add_command(
        "facts", _facts, _build_warehouse_parser(), _build_source_parser()
    )
    subparser.add_argument(
        "--suite",
        help="JSON expectations for the clean tables (default: the bundled ones)",
    )

    add_command("check", _check, _build_warehouse_parser())

    subparser = add_command("export", _export, _build_warehouse_parser())
    subparser.add_argument(
        "names",
        nargs="*",
        help="tables and views (default: the four dimensions and three views)",
    )
    subparser.add_argument(
        "--output",
        required=True,
        help="folder of the export; an earlier one in it is replaced",
    )

    subparser = add_command("profile", _profile)
    subparser.add_argument("csv", help="CSV file or folder")
    subparser.add_argument(
        "--report-dir", required=True, help="new folder for the reports"
    )

    subparser = add_command("run", _run)
    subparser.add_argument(
        "job",
        type=_job,
        help="module and function, such as plans.samples.clean_calidad",
    )
    subparser.add_argument("--data", required=True, help="folder of the input tables")
    subparser.add_argument(
        "--output", help="new folder for the result (default: print its first rows)"
    )
    subparser.add_argument(
        "--warehouse", dest="root", help="for jobs that store tables"
    )
    subparser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="for jobs that have a run date (default: today)",
    )
    subparser.add_argument("--report-dir", help="for jobs that export reports")
    subparser.add_argument(
        "--every",
        help="for streams: keep polling at this interval, such as '5 minutes'",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("acequia").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except QualityError as error:
        log.error("%s", error)
        return 1
    except FileNotFoundError as error:
        log.error("Not found: %s", error)
        return 2
    except FileExistsError as error:
        log.error("Exists already: %s", error)
        return 2
    except (argparse.ArgumentError, staging.ServiceError) as error:
        log.error("%s", error)
        return 2
    return 0
