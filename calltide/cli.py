"""The command line: the main jobs on catalog tables, and any plan on a folder of tables."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from calltide import config
from calltide.jobs import (
    corrections,
    cycle,
    detection,
    ingestion,
    models,
    reporting,
    scoring,
)
from calltide.models.registry import Registry
from calltide.models.transformer import Transformer
from calltide.operators.detector import Detector
from calltide.operators.forest import ForestSpec
from calltide.operators.scoring import Scorer
from calltide.plans.index import all_plans
from calltide.session import get_session
from calltide.sources.catalog import qualified, read_table
from calltide.sources.sharded import ShardedTable
from calltide.streaming.monitor import monitor_calls
from calltide.streaming.runtime import Schedule, await_queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv`` names."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("calltide").setLevel(logging.INFO)
    arguments.command(arguments)


def _list(_: argparse.Namespace) -> None:
    """List the plans."""
    for name, plan in all_plans().items():
        print(f"{name:28} {inspect.getdoc(plan).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a plan on a folder of Parquet tables."""
    result = all_plans()[arguments.plan](get_session(), arguments.folder)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _score(arguments: argparse.Namespace) -> None:
    """Score a catalog table of calls."""
    spark = get_session()
    tables = (arguments.source, arguments.scored, arguments.schema)
    options = {"polarities": arguments.polarities, "table_format": arguments.format}
    if arguments.transformer:
        model = Transformer.from_folder(spark, arguments.transformer)
        scoring.write_scores(
            spark, Scorer(model, batch_size=arguments.batch_size), *tables, **options
        )
    else:
        options |= {
            "batch_size": arguments.batch_size,
            "version": arguments.version,
            "stamp": arguments.stamp,
        }
        scoring.score_table(
            spark,
            _load_registry(arguments),
            *tables,
            not arguments.base_model,
            **options,
        )


def _register(arguments: argparse.Namespace) -> None:
    """Register a transformer's ONNX export as the next model version."""
    versions = qualified("model_versions", arguments.schema)
    details = (arguments.description, arguments.chunk_width)
    print(
        models.register_transformer(
            get_session(), versions, arguments.folder, arguments.store, *details
        )
    )


def _import(arguments: argparse.Namespace) -> None:
    """Overwrite a call table with a folder of spreadsheet exports."""
    ingestion.import_csv(
        get_session(), arguments.folder, qualified(arguments.target, arguments.schema)
    )


def _correct(arguments: argparse.Namespace) -> None:
    """Merge the change feed into the scored table, scoring only new and changed texts."""
    updates = read_table(get_session(), "call_updates", arguments.schema)
    corrections.rescore_changes(
        _open_scored_table(arguments),
        updates,
        Scorer.of(_load_registry(arguments).current()),
    )


def _surveys(arguments: argparse.Namespace) -> None:
    """Merge the survey responses into the scored table."""
    surveys = read_table(get_session(), "surveys", arguments.schema)
    corrections.merge_surveys(_open_scored_table(arguments), surveys, arguments.schema)


def _cycle(arguments: argparse.Namespace) -> None:
    """Carry all four-hour cycles that are due from the feeds to alerts and the dashboard."""
    spark, schema = get_session(), arguments.schema
    scorer = Scorer.of(_load_registry(arguments).current())
    detector = detection.load_detector(spark, schema)
    feeds = {feed: read_table(spark, feed, schema) for feed in cycle.FEEDS}
    cycle.run_cycles(feeds, arguments.until, scorer, detector, schema)


def _rollback(arguments: argparse.Namespace) -> None:
    """Score the scored table again with the previous model."""
    scoring.roll_back(
        get_session(),
        _load_registry(arguments),
        qualified(arguments.scored, arguments.schema),
    )


def _detect(arguments: argparse.Namespace) -> None:
    """Flag the most unusual calls of the scored table."""
    job = (
        detection.explore_anomalies if arguments.reports else detection.detect_anomalies
    )
    options = {
        "schema": arguments.schema,
        "contamination": arguments.contamination,
        "seed": arguments.seed,
    }
    job(get_session(), arguments.scored, table_format=arguments.format, **options)


def _dashboards(arguments: argparse.Namespace) -> None:
    """Write the dashboard tables from the flagged table."""
    spark, schema = get_session(), arguments.schema
    flagged = read_table(spark, config.FLAGGED_TABLE, schema)
    agents = read_table(spark, "agents", schema)
    reporting.write_dashboards(flagged, agents, schema, arguments.format)


def _fit(arguments: argparse.Namespace) -> None:
    """Fit a detector on the scored table and save it for the monitor."""
    spark = get_session()
    scored = read_table(spark, arguments.scored, arguments.schema)
    detector = Detector.fit(
        scored, arguments.contamination, ForestSpec(seed=arguments.seed)
    )
    detection.save_detector(spark, detector, arguments.schema)


def _monitor(arguments: argparse.Namespace) -> None:
    """Carry the call files of a folder through to alerts and a dashboard table."""
    spark, schema = get_session(), arguments.schema
    scorer = Scorer.of(_load_registry(arguments).current())
    detector = detection.load_detector(spark, schema)
    schedule = Schedule(arguments.progress, arguments.every)
    await_queries(
        monitor_calls(spark, arguments.folder, schema, scorer, detector, schedule)
    )


def _open_scored_table(arguments: argparse.Namespace) -> ShardedTable:
    return ShardedTable.adopt(
        get_session(), qualified(arguments.scored, arguments.schema), journaled=True
    )


def _load_registry(arguments: argparse.Namespace) -> Registry:
    spark, schema = get_session(), arguments.schema
    return Registry(
        read_table(spark, "model_versions", schema),
        read_table(spark, "model_weights", schema),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="calltide", description=__doc__)
    commands = parser.add_subparsers(required=True)
    schema = argparse.ArgumentParser(add_help=False)
    schema.add_argument("--schema", help="the catalog schema of all tables")
    tables = argparse.ArgumentParser(add_help=False, parents=[schema])
    tables.add_argument(
        "--scored", default=config.SCORED_TABLE, help="the scored table"
    )
    forest = argparse.ArgumentParser(add_help=False, parents=[tables])
    forest.add_argument("--contamination", type=float, default=config.CONTAMINATION)
    forest.add_argument("--seed", type=int, default=config.SEED)

    storage = argparse.ArgumentParser(add_help=False)
    storage.add_argument(
        "--format", help="the format of the tables written, such as orc"
    )

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__, parents=parents
        )
        own.set_defaults(command=command)
        return own

    add(_list)
    run = add(_run)
    run.add_argument("plan", choices=all_plans(), metavar="plan")
    run.add_argument("folder")
    run.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )

    score = add(_score, tables, storage)
    score.add_argument("--source", default=config.SOURCE_TABLE)
    score.add_argument("--batch-size", type=int, default=config.BATCH_SIZE)
    score.add_argument(
        "--polarities",
        action="store_true",
        help="add signed sentiment, which dashboards need",
    )
    score.add_argument(
        "--stamp", action="store_true", help="record the model's version in every row"
    )
    model = score.add_mutually_exclusive_group()
    model.add_argument(
        "--version",
        type=int,
        help="use this registered version instead of the current one",
    )
    model.add_argument(
        "--base-model", action="store_true", help="ignore the registered versions"
    )
    model.add_argument(
        "--transformer",
        metavar="FOLDER",
        help="use this ONNX export instead of the registry",
    )
    add(_rollback, tables)
    register = add(_register, schema)
    register.add_argument("folder")
    register.add_argument(
        "--store",
        required=True,
        help="a shared folder that keeps the registry's model files",
    )
    register.add_argument("--description", default="Pretrained transformer")
    register.add_argument("--chunk-width", type=int, default=config.CHUNK_WIDTH)

    importer = add(_import, schema)
    importer.add_argument("folder")
    importer.add_argument("--target", default=config.SOURCE_TABLE)
    add(_correct, tables)
    add(_surveys, tables)
    add(_cycle, schema).add_argument(
        "--until", type=datetime.datetime.fromisoformat, default=datetime.datetime.now()
    )

    add(_detect, forest, storage).add_argument(
        "--reports", action="store_true", help="also write the study's tables"
    )
    add(_dashboards, schema, storage)
    add(_fit, forest)
    monitor = add(_monitor, schema)
    monitor.add_argument("folder")
    monitor.add_argument(
        "--progress",
        required=True,
        help="a shared folder from which the next start resumes",
    )
    monitor.add_argument(
        "--every", help="keep running at this interval, such as '4 hours'"
    )
    return parser
