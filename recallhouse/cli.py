"""Command-line interface. See ``python -m recallhouse --help``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from recallhouse import catalog
from recallhouse.audits.integrity import violations
from recallhouse.language.gram_detector import load_pretrained_labeller
from recallhouse.language.labeller import LabelRules, NoteLabeller
from recallhouse.language.training import train_detectors, load_trained_labeller
from recallhouse.plans.feeds import get_current_state
from recallhouse.plans.load import backfill
from recallhouse.plans.refresh import refresh, refresh_files
from recallhouse.plans.warehouse import Warehouse
from recallhouse.schemas import ENTITIES
from recallhouse.session import build_session
from recallhouse.sources.collection_files import read_folder
from recallhouse.sources.exports import Exports
from recallhouse.streaming.jobs import JOBS
from recallhouse.streaming.replay import read_inbox

_ENTITIES = {entity.name: entity for entity in ENTITIES}

_OPTIONS = {
    "name": {"help": "a name that 'list' shows"},
    "job": {"choices": list(JOBS)},
    "table": {"choices": list(_ENTITIES)},
    "--source": {"required": True, "help": "folder of exported tables"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--output": {
        "help": "new folder for the result as Parquet; without it, some rows are shown"
    },
    "--files": {
        "help": "a database file, or a folder of <collection id>/<file>; not the export"
    },
    "--pattern": {"default": "*", "help": "which file names count, such as '*.db'"},
    "--collection": {
        "type": int,
        "help": "the collection of all these files, wherever they lie",
    },
    "--deletions": {
        "action": "store_true",
        "help": "remove rows that the newest file lacks",
    },
    "--database": {
        "default": "default",
        "help": "the catalog's database for the views",
    },
    "--retention-days": {
        "type": float,
        "default": 7,
        "help": "how long a replaced copy is kept",
    },
    "--max-bytes": {
        "type": int,
        "help": "cut a backlog into batches of about this size",
    },
    "--inbox": {
        "required": True,
        "help": "folder with one folder of arriving files per table",
    },
    "--state": {
        "required": True,
        "help": "folder for the job's table and its progress",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--detectors": {
        "help": "folder of trained detectors, instead of the exported weights"
    },
    "--to": {"required": True, "help": "folder for the trained detectors"},
    "--languages": {
        "nargs": "+",
        "default": LabelRules.accepted,
        "help": "the studied languages",
    },
}


def _build_spark(args: argparse.Namespace) -> SparkSession:
    return build_session(f"recallhouse {args.command}")


def _open_existing_warehouse(args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(_build_spark(args), args.warehouse)
    if not warehouse.exists():
        raise SystemExit(f"there is no warehouse at {args.warehouse}")
    return warehouse


def _load_labeller(spark: SparkSession, args: argparse.Namespace) -> NoteLabeller:
    rules = LabelRules(accepted=tuple(args.languages))
    if args.detectors:
        return load_trained_labeller(spark, args.detectors, rules)
    return load_pretrained_labeller(Exports(spark, args.source), rules)


def _list(args: argparse.Namespace) -> None:
    """List the available queries."""
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name:30}{query.__doc__.splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a query on a folder of exports; analytics and model queries also accept a warehouse."""
    query = catalog.get_all_queries().get(args.name)
    if query is None:
        raise SystemExit(f"there is no query {args.name}; see 'list'")
    result = query(_build_spark(args), args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _refresh(args: argparse.Namespace) -> None:
    """Load new deliveries, then refresh the derived tables."""
    spark = _build_spark(args)
    refresh(spark, args.source, args.warehouse, _load_labeller(spark, args))


def _refresh_files(args: argparse.Namespace) -> None:
    """Load the learners' database files, then rebuild the derived tables."""
    spark = _build_spark(args)
    files = (
        read_folder(spark, args.files, args.pattern, args.collection)
        if args.files
        else None
    )
    refresh_files(
        spark,
        args.source,
        args.warehouse,
        _load_labeller(spark, args),
        files,
        args.deletions,
    )


def _backfill(args: argparse.Namespace) -> None:
    """Backfill a table with the rows the daily load skipped, then rebuild the derived tables."""
    warehouse = _open_existing_warehouse(args)
    entity = _ENTITIES[args.table]
    exports = Exports(warehouse.spark, args.source)
    source = exports.full_copy(entity)
    if exports.has_feeds():
        source = get_current_state(source, exports.feed(entity))
    backfill(warehouse, entity, source, _load_labeller(warehouse.spark, args))
    warehouse.rebuild()


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the files in an inbox, resuming from its last checkpoint."""
    spark = _build_spark(args)
    job = JOBS[args.job](Exports(spark, args.source), args.state)
    streams = read_inbox(spark, args.inbox, job.inputs, args.max_bytes)
    job.start(*streams, every=args.every).awaitTermination()


def _rebuild(args: argparse.Namespace) -> None:
    """Rebuild the staging table and the report from the stored raw tables."""
    _open_existing_warehouse(args).rebuild()


def _check(args: argparse.Namespace) -> None:
    """Validate a warehouse's keys, cursors and derived tables; fail on any violation."""
    results = violations(_open_existing_warehouse(args)).collect()
    for rule, count in results:
        print(f"{count:10}  {rule}")
    if any(count for _, count in results):
        raise SystemExit("the warehouse breaks some rules")


def _publish(args: argparse.Namespace) -> None:
    """Publish the tables as SQL views that stay up to date across refreshes."""
    _open_existing_warehouse(args).publish(args.database)


def _unused(args: argparse.Namespace) -> None:
    """List folders of superseded table versions past the retention period, for cleanup."""
    for table in _open_existing_warehouse(args).tables:
        for folder in table.unused_folders(timedelta(days=args.retention_days)):
            print(folder)


def _train(args: argparse.Namespace) -> None:
    """Train both language detectors on the exported labelled phrases."""
    train_detectors(
        Exports(_build_spark(args), args.source).read_spread("language_samples"),
        args.to,
    )


_LOAD_OPTIONS = ["--source", "--warehouse", "--detectors", "--languages"]
_FILE_OPTIONS = ["--files", "--pattern", "--collection", "--deletions"]
_COMMANDS = {
    "list": (_list, []),
    "query": (_query, ["name", "--source", "--output"]),
    "refresh": (_refresh, _LOAD_OPTIONS),
    "refresh-files": (_refresh_files, [*_LOAD_OPTIONS, *_FILE_OPTIONS]),
    "backfill": (_backfill, ["table", *_LOAD_OPTIONS]),
    "stream": (
        _stream,
        ["job", "--source", "--inbox", "--state", "--every", "--max-bytes"],
    ),
    "rebuild": (_rebuild, ["--warehouse"]),
    "check": (_check, ["--warehouse"]),
    "publish": (_publish, ["--warehouse", "--database"]),
    "unused": (_unused, ["--warehouse", "--retention-days"]),
    "train": (_train, ["--source", "--to"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="recallhouse")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("recallhouse").setLevel(logging.INFO)
    args.run(args)
