"""Command-line interface with one subcommand per job. Run `python -m venuescout --help` to list them."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from venuescout import catalog
from venuescout.jobs import incremental, merge, publish, quarantine, refresh
from venuescout.queries import all_queries
from venuescout.queries.models import MODELS
from venuescout.queries.tables import BOUNDARY_SETTING, WAREHOUSE_SETTING, Tables
from venuescout.session import build_session
from venuescout.sources import osm, releases
from venuescout.sources.files import Files
from venuescout.sources.inputs import (
    BOUNDARY,
    DEFAULT_BOUNDARY,
    MAP_EXTRACT,
    Inputs,
    open_inputs,
)
from venuescout.sources.layouts import LICENSE_UPDATES
from venuescout.sources.warehouse import Warehouse
from venuescout.streaming import licenses, places
from venuescout.streaming.runner import read_file_stream

logger = logging.getLogger(__name__)

_EXPORTS = {
    "venues": publish.export_venues,
    "geojson": publish.export_features,
    "business-points": publish.export_business_points,
    "contacts": publish.export_contacts,
}
_MERGES = {
    "licenses": (LICENSE_UPDATES.source, merge.merge_licenses),
    "status-history": (LICENSE_UPDATES.source, merge.merge_status_history),
    "places": (osm.RESPONSES_SOURCE, merge.merge_places),
}
_STREAM_SOURCES = {
    places.CURRENT_PLACES: osm.RESPONSES_SOURCE,
    places.MATCHED_BUILDINGS: MAP_EXTRACT,
    licenses.DAILY_COUNTS: LICENSE_UPDATES.source,
    licenses.ACTIVE_BY_BIN: LICENSE_UPDATES.source,
}


def _open_inputs(spark: SparkSession, args: Namespace) -> Inputs:
    return open_inputs(spark, args.input, args.boundary)


def _show_or_write(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir is None:
        df.show(50, truncate=40)
    elif Files(df.sparkSession).exists(output_dir):
        raise FileExistsError(
            f"{output_dir} already exists; results go to a new folder"
        )
    else:
        df.write.parquet(output_dir)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Build the warehouse tables from the inputs."""
    run = refresh.refresh(
        _open_inputs(spark, args),
        Warehouse(spark, args.warehouse),
        args.tables,
        args.strict,
        args.resume,
    )
    _show_or_write(run.checked().metrics(spark))


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a table and its downstream dependents."""
    run = refresh.rebuild(
        _open_inputs(spark, args),
        Warehouse(spark, args.warehouse),
        args.name,
        args.strict,
    )
    _show_or_write(run.checked().metrics(spark))


def _validate(spark: SparkSession, args: Namespace) -> None:
    """List the invalid values that would fail a strict load."""
    _show_or_write(
        quarantine.validate(
            _open_inputs(spark, args), Warehouse(spark, args.warehouse), args.strict
        )
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Build, publish and reconcile the venue JSON from the inputs."""
    _show_or_write(
        publish.publish(
            _open_inputs(spark, args),
            Warehouse(spark, args.warehouse),
            args.output,
            args.strict,
        )
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export from the warehouse tables, overwriting the export folder or the website's single venues file."""
    if args.single_file and args.name != "venues":
        raise SystemExit("Only the venues can be exported as a single file.")
    export_fn = publish.release_site if args.single_file else _EXPORTS[args.name]
    export_fn(Warehouse(spark, args.warehouse), args.output)


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Finish an export that was interrupted while committing its fully written files."""
    releases.finalize_release(spark, args.output)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge an update feed into its warehouse table."""
    source, merge_fn = _MERGES[args.name]
    merge_fn(Warehouse(spark, args.warehouse), _open_inputs(spark, args).read(source))


def _update_venues(spark: SparkSession, args: Namespace) -> None:
    """Merge both update feeds and publish only the venue documents that changed."""
    inputs = _open_inputs(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.has(catalog.VENUES):
        refresh.refresh(inputs, warehouse, [catalog.VENUES]).checked()
    # Fail the job on an unreadable boundary, which would otherwise remove every updated business.
    sources = (BOUNDARY, LICENSE_UPDATES.source, osm.RESPONSES_SOURCE)
    source_dfs = (catalog.read_source(inputs, name, strict=True) for name in sources)
    _show_or_write(
        incremental.apply_updates(warehouse, *source_dfs, args.output)
        .groupBy("change")
        .count()
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a table from the files arriving in a feed folder."""
    warehouse = Warehouse(spark, args.warehouse)
    feed = read_file_stream(spark, _STREAM_SOURCES[args.name], args.feed, args.format)
    if args.name == places.CURRENT_PLACES:
        query = places.maintain_current_places(feed, warehouse, args.every)
    elif args.name == places.MATCHED_BUILDINGS:
        boundary = catalog.read_source(_open_inputs(spark, args), BOUNDARY)
        query = places.maintain_matched_buildings(
            feed, warehouse.read(catalog.FOOTPRINTS), boundary, warehouse, args.every
        )
    elif args.name == licenses.DAILY_COUNTS:
        query = licenses.maintain_daily_counts(feed, warehouse, args.every)
    else:
        query = licenses.maintain_active_counts(
            feed, warehouse.read(catalog.LICENSES), warehouse, args.every
        )
    query.awaitTermination()


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders not referenced by any current table, so a cleanup job can remove them."""
    print(*Warehouse(spark, args.warehouse).unused_folders(), sep="\n")


def _configure_queries(spark: SparkSession, args: Namespace) -> None:
    spark.conf.set(BOUNDARY_SETTING, args.boundary)
    spark.conf.set(WAREHOUSE_SETTING, args.warehouse or "")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a report and show it, or write it as Parquet to a new folder."""
    _configure_queries(spark, args)
    _show_or_write(all_queries()[args.name](spark, args.input), args.output)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model, save it to a new folder, and evaluate it on the holdout set."""
    _configure_queries(spark, args)
    model = MODELS[args.name]
    _show_or_write(
        model.learn(model.examples(Tables(spark, args.input)), args.model).rows,
        args.output,
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a newer snapshot with a saved model."""
    _configure_queries(spark, args)
    model = MODELS[args.name]
    _show_or_write(
        model.score(model.examples(Tables(spark, args.input)), args.model), args.output
    )


_OPTIONS = {
    "input": {"help": "folder of delivered files or raw Parquet tables"},
    "warehouse": {"help": "folder of the stored tables"},
    "output": {"help": "folder to write to"},
    "model": {"help": "folder of the saved model"},
    "feed": {"help": "folder in which the feed's files arrive"},
    "boundary": {
        "default": DEFAULT_BOUNDARY,
        "help": "name of the boundary file (default %(default)s)",
    },
    "tables": {
        "nargs": "+",
        "choices": list(catalog.TABLES),
        "metavar": "TABLE",
        "help": "only these tables",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on a bad value instead of only quarantining its row",
    },
    "resume": {
        "action": "store_true",
        "help": "keep finished tables whose inputs have not changed",
    },
    "single-file": {
        "action": "store_true",
        "help": f"replace only {publish.SITE_FILE}, with all venues",
    },
    "format": {
        "default": "parquet",
        "choices": ["parquet", "json"],
        "help": "format of the feed's files",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch this often, such as '1 minute'",
    },
}

# Command name -> (handler, positional argument choices, required options, optional options).
_COMMANDS = {
    "refresh": (_refresh, None, "input warehouse", "boundary tables strict resume"),
    "rebuild": (_rebuild, catalog.TABLES, "input warehouse", "boundary strict"),
    "validate": (_validate, None, "input warehouse", "strict"),
    "publish": (_publish, None, "input warehouse output", "boundary strict"),
    "export": (_export, _EXPORTS, "warehouse output", "single-file"),
    "recover": (_recover, None, "output", ""),
    "merge": (_merge, _MERGES, "input warehouse", ""),
    "update-venues": (_update_venues, None, "input warehouse output", "boundary"),
    "stream": (
        _stream,
        _STREAM_SOURCES,
        "input warehouse feed",
        "boundary format every",
    ),
    "query": (_query, all_queries(), "input", "warehouse boundary output"),
    "train": (_train, MODELS, "input model", "warehouse output"),
    "score": (_score, MODELS, "input model", "warehouse output"),
    "unused": (_list_unused_folders, None, "warehouse", ""),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="venuescout",
        description="Find buildings that could host an art exhibition.",
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    parser.set_defaults(boundary=DEFAULT_BOUNDARY)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, choices, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name",
                choices=sorted(choices),
                metavar="NAME",
                help="one of: %(choices)s",
            )
        for option in f"{required} {optional}".split():
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 on a data or I/O error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except (
        refresh.RefreshError,
        quarantine.InvalidValuesError,
        publish.ReconciliationError,
        OSError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0
