"""The command line: a whole risk run from downloaded files, or any ready-made job by name."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from tenorwise.grid import STANDARD_GRID, TenorGrid
from tenorwise.jobs.risk_run import STAGES, RiskRun
from tenorwise.jobs.run_log import StageFailedError
from tenorwise.queries.catalog import QUERIES
from tenorwise.session import build_session
from tenorwise.settings import DEFAULT_SETTINGS, Settings
from tenorwise.sources.quote_files import treasury_manifest
from tenorwise.sources.results import ResultStore
from tenorwise.sources.schemas import INPUT_SCHEMAS


def _run(arguments: argparse.Namespace) -> None:
    spark = build_session()

    def read_optional_table(name: str, path: str | None):
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path) if path else None

    tenors = read_optional_table("tenors", arguments.tenors)
    RiskRun(
        ResultStore(spark, arguments.output),
        TenorGrid.from_table(tenors) if tenors else STANDARD_GRID,
        downloads=arguments.downloads,
        manifest=read_optional_table("series_manifest", arguments.manifest)
        or treasury_manifest(spark),
        positions=read_optional_table("positions", arguments.positions),
        market_events=read_optional_table("market_events", arguments.events),
        settings=Settings(
            arguments.min_tenors,
            arguments.fill_limit,
            arguments.components,
            tuple(arguments.sigma_multiples),
            tuple(arguments.key_scenarios),
            tuple(arguments.charted_tenors),
        ),
        strict=arguments.strict,
    ).run(arguments.stage, arguments.resume)


def _run_query(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    options = {"output_dir": arguments.output} if accepts_output_dir else {}
    result = query(build_session(), arguments.tables, **options)
    if arguments.output:
        result.write.mode("overwrite").parquet(
            f"{arguments.output}/answers/{arguments.name}"
        )
    else:
        result.show(truncate=False)


def _list_queries(arguments: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _parse_scenario(text: str) -> tuple[int, str]:
    pc, shock_type = text.split(":")
    return int(pc), shock_type


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tenorwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run the risk job on a folder of yield files"
    )
    run_parser.set_defaults(action=_run)
    run_parser.add_argument("downloads", help="folder with one CSV file per series")
    run_parser.add_argument(
        "output", help="folder for the saved stages, reports and CSV exports"
    )
    run_parser.add_argument(
        "--manifest", help="Parquet table of series (default: nine Treasury series)"
    )
    run_parser.add_argument(
        "--positions", help="Parquet table of positions (default: the standard book)"
    )
    run_parser.add_argument(
        "--tenors", help="Parquet table of tenors (default: 1M to 30Y)"
    )
    run_parser.add_argument(
        "--events", help="Parquet table of market events for the history chart"
    )
    run_parser.add_argument(
        "--stage", action="append", choices=STAGES, help="run only this stage"
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="skip the stages that are up to date"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="stop on any unusable input"
    )
    run_parser.add_argument(
        "--min-tenors", type=int, default=DEFAULT_SETTINGS.min_tenors
    )
    run_parser.add_argument(
        "--fill-limit", type=int, default=DEFAULT_SETTINGS.fill_limit
    )
    run_parser.add_argument(
        "--components", type=int, default=DEFAULT_SETTINGS.components
    )
    run_parser.add_argument(
        "--sigma-multiples",
        type=float,
        nargs="+",
        default=DEFAULT_SETTINGS.sigma_multiples,
    )
    run_parser.add_argument(
        "--charted-tenors", nargs="+", default=DEFAULT_SETTINGS.charted_tenors
    )
    run_parser.add_argument(
        "--key-scenarios",
        type=_parse_scenario,
        nargs="+",
        default=DEFAULT_SETTINGS.key_scenarios,
        help="the scenarios to attribute, each like 1:2-sigma",
    )

    query_parser = subparsers.add_parser(
        "query", help="run one ready-made job on a folder of tables"
    )
    query_parser.set_defaults(action=_run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("tables", help="folder with the input tables")
    query_parser.add_argument(
        "--output", help="folder for the result (default: show its first rows)"
    )

    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        action=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tenorwise").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except (FileNotFoundError, StageFailedError) as error:
        print(f"tenorwise: {error}", file=sys.stderr)
        return 1
    return 0
