"""The command line. Every command exits with status 1 if its job or its check fails, else 0."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ShelfcastError
from shelfcast.plans import build, publish, train, verify
from shelfcast.plans.ingest import LoadMode, ingest, load_with_quarantine
from shelfcast.plans.refresh import refresh
from shelfcast.plans.run import run_pipeline
from shelfcast.plans.withdraw import withdraw_files
from shelfcast.quality import contracts
from shelfcast.quality.registry import lint_entries, load_registry
from shelfcast.queries import building, checking, loading, modelling, reporting, streams
from shelfcast.schemas import DAILY_SALES, PRODUCTS, RAW, STAGING
from shelfcast.session import build_session
from shelfcast.sources.landing import ReadOptions
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import lines, serving
from shelfcast.streaming.files import stream_files

log = logging.getLogger("shelfcast")

QUERIES = {
    name: function
    for module in (loading, building, checking, reporting, modelling, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_LINE_STREAMS = {
    "staging": lines.stream_staging,
    "daily-sales": lines.stream_daily_sales,
    "products": lines.stream_products,
    "latest-features": serving.stream_latest_features,
    "load-checks": lines.stream_load_checks,
    "sliding-demand": lines.stream_sliding_demand,
}
_SUITES = {
    "contracts": contracts.CONTRACTS,
    "invariants": contracts.INVARIANTS,
    "raw": {RAW.name: contracts.RAW_CHECKS},
}
_FORECAST_MODELS = {
    "leak-free": train.train_leak_free,
    "boosted-trees": train.train_boosted_trees,
}
_SIDE_TABLES = {
    "description-history": publish.publish_description_history,
    "sketches": publish.publish_sketches,
}

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], bool | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, by default in the active or a new session, and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        passed = args.command(
            spark or SparkSession.getActiveSession() or build_session(), args
        )
    except (ShelfcastError, FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    return 1 if passed is False else 0


def _init(spark: SparkSession, args: Arguments) -> None:
    """create the layers and their tables where they are absent"""
    Warehouse(spark, args.warehouse).create()


def _ingest(spark: SparkSession, args: Arguments) -> bool:
    """load a CSV or XLSX file, or a folder of them, into the raw table"""
    result = ingest(
        Warehouse(spark, args.warehouse),
        args.source,
        args.mode,
        options=_read_options(args),
        all_or_nothing=args.all_or_nothing,
    )
    for skipped in result.report.filter("reason IS NOT NULL").toLocalIterator():
        log.warning("%s %s: %s", skipped.status, skipped.path, skipped.reason)
    return result.files_loaded > 0 or result.files_skipped == 0


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """load Parquet rows of decoded text, and put those with a bad value in quarantine"""
    load_with_quarantine(
        Warehouse(spark, args.warehouse), spark.read.parquet(args.folder)
    )


def _withdraw(spark: SparkSession, args: Arguments) -> None:
    """remove wrongly loaded source files from the raw table and from every layer"""
    withdraw_files(Warehouse(spark, args.warehouse), args.files)


def _staging(spark: SparkSession, args: Arguments) -> None:
    """rebuild staging from the raw table"""
    build.build_staging(Warehouse(spark, args.warehouse))


def _marts(spark: SparkSession, args: Arguments) -> None:
    """rebuild the daily sales fact and the product dimension"""
    build.build_marts(Warehouse(spark, args.warehouse))


def _features(spark: SparkSession, args: Arguments) -> None:
    """rebuild the feature table"""
    build.build_features(Warehouse(spark, args.warehouse), gate=args.gate)


def _build_all(spark: SparkSession, args: Arguments) -> None:
    """rebuild staging, both marts and the features"""
    sizes = build.build_all(
        Warehouse(spark, args.warehouse), resume=args.resume, gate=args.gate
    )
    log.info("%s", sizes)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """take appended raw lines into all layers without a full rebuild"""
    log.info("%s", refresh(Warehouse(spark, args.warehouse)))


def _publish(spark: SparkSession, args: Arguments) -> None:
    """rebuild the description history or the monthly sketches from staging"""
    warehouse = Warehouse(spark, args.warehouse)
    staged = build.require_non_empty(warehouse.staging.read(), warehouse.staging.name)
    _SIDE_TABLES[args.table](warehouse, staged)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """merge each table's appends and upserts, and print the folders that are no longer used"""
    for table in publish.list_stored_tables(Warehouse(spark, args.warehouse)):
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _quality(spark: SparkSession, args: Arguments) -> bool:
    """check the stored layers against a suite of quality checks"""
    results = verify.run_contracts(
        Warehouse(spark, args.warehouse), _SUITES[args.suite]
    )
    return all(result.passed for result in results)


def _audit(spark: SparkSession, args: Arguments) -> bool:
    """run the contracts on Parquet tables from outside the warehouse"""
    paths = {
        STAGING.name: args.staging,
        DAILY_SALES.name: args.fact,
        PRODUCTS.name: args.dimension,
    }
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    return all(
        result.passed
        for result in verify.report_results(contracts.check_tables(tables))
    )


def _validate_registry(spark: SparkSession, args: Arguments) -> bool:
    """check that every registered feature is a column of the stored feature table"""
    warehouse = Warehouse(spark, args.warehouse)
    entries = load_registry(spark, args.registry)
    for entry_id, rule, field_name, revision in lint_entries(entries).toLocalIterator():
        log.warning(
            "revision %d, entry %d: %s (%s)", revision, entry_id, rule, field_name
        )
    passed = verify.registry_passes(warehouse, entries)
    if passed and args.publish:
        verify.publish_registry(warehouse, entries)
    return passed


def _train(spark: SparkSession, args: Arguments) -> None:
    """train a model on the stored features, evaluate it and save both"""
    warehouse = Warehouse(spark, args.warehouse)
    if args.model == "baseline":
        train.train_baseline(warehouse, args.output)
    else:
        features = build.require_non_empty(
            warehouse.features.read(), warehouse.features.name
        )
        train.publish_leak_free_features(warehouse, features)
        _FORECAST_MODELS[args.model](warehouse, args.output)


def _forecast(spark: SparkSession, args: Arguments) -> None:
    """publish each series' expected demand on the coming day"""
    train.forecast_next_day(Warehouse(spark, args.warehouse), args.output)


def _run(spark: SparkSession, args: Arguments) -> None:
    """ingest, build, check and train in one go"""
    summary = run_pipeline(
        spark,
        args.source,
        args.warehouse,
        mode=args.mode,
        options=_read_options(args),
        registry=load_registry(spark, args.registry),
    )
    log.info("%s", summary)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """keep a table current from a folder of arriving files or Parquet raw lines"""
    warehouse = Warehouse(spark, args.warehouse)
    if args.job == "files":
        query = stream_files(
            args.folder, warehouse, args.interval, options=_read_options(args)
        )
    else:
        arriving = lines.read_line_stream(spark, args.folder)
        query = _LINE_STREAMS[args.job](arriving, warehouse, args.interval)
    query.awaitTermination()


def _sql(spark: SparkSession, args: Arguments) -> None:
    """run Spark SQL over the warehouse's tables"""
    warehouse = Warehouse(spark, args.warehouse)
    text = args.statement.lower().replace("`", "")
    for table in publish.list_stored_tables(warehouse):
        warehouse.register_views([table], qualified=table.name in text)
    _write_or_show(spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: Arguments) -> None:
    """run a ready-made job over a dataset folder or a built warehouse"""
    _write_or_show(QUERIES[args.name](spark, args.folder), args.output)


def _read_options(args: Arguments) -> ReadOptions:
    return ReadOptions(time_formats=tuple(args.time_format or ()))


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    arguments = {
        "warehouse": {"help": "the warehouse folder"},
        "source": {"help": "a CSV or XLSX file, or a folder of them"},
        "folder": {"help": "the folder to read"},
        "statement": {
            "help": "SQL over marts.dim_product, or just dim_product, and so on"
        },
        "files": {"nargs": "+", "help": "the names under which the files were loaded"},
        "table": {"choices": _SIDE_TABLES},
        "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
        "job": {"choices": ["files", *_LINE_STREAMS]},
        "--mode": {
            "choices": [mode.value for mode in LoadMode],
            "default": LoadMode.SAFE,
        },
        "--all-or-nothing": {
            "action": "store_true",
            "help": "load nothing if any file is refused",
        },
        "--time-format": {
            "action": "append",
            "help": "also accept times like 'M/d/yyyy H:mm'",
        },
        "--gate": {
            "choices": contracts.BLOCKING_POLICIES,
            "help": "which contracts must pass",
        },
        "--resume": {
            "action": "store_true",
            "help": "skip the stages that are up to date",
        },
        "--suite": {"choices": _SUITES, "default": "contracts"},
        "--registry": {"help": "your own registry, as TOML, JSON, YAML or Parquet"},
        "--publish": {
            "action": "store_true",
            "help": "store the registry if it passes",
        },
        "--model": {"choices": ["baseline", *_FORECAST_MODELS], "default": "baseline"},
        "--output": {"help": "a new folder for the result"},
        "--interval": {
            "help": "keep running, such as every '1 minute', after catching up"
        },
    }

    def add(command: Command, *names: str) -> None:
        title = command.__name__.strip("_").replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(title, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for name in names:
            subparser.add_argument(name, **arguments.get(name, {}))

    add(_init, "warehouse")
    add(_ingest, "warehouse", "source", "--mode", "--all-or-nothing", "--time-format")
    add(_quarantine, "warehouse", "folder")
    add(_withdraw, "warehouse", "files")
    add(_staging, "warehouse")
    add(_marts, "warehouse")
    add(_features, "warehouse", "--gate")
    add(_build_all, "warehouse", "--resume", "--gate")
    add(_refresh, "warehouse")
    add(_publish, "warehouse", "table")
    add(_compact, "warehouse")
    add(_quality, "warehouse", "--suite")
    add(_audit, "staging", "fact", "dimension")
    add(_validate_registry, "warehouse", "--registry", "--publish")
    add(_train, "warehouse", "--model", "--output")
    add(_forecast, "warehouse", "--output")
    add(_run, "warehouse", "source", "--mode", "--time-format", "--registry")
    add(_stream, "warehouse", "job", "folder", "--interval", "--time-format")
    add(_sql, "warehouse", "statement", "--output")
    add(_query, "folder", "name", "--output")
    return parser
