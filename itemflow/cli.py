"""Turn invoice files into a table of standardized item names."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from itemflow.backends import Backends, hosted
from itemflow.backends.documents import read_picture, read_text_layer
from itemflow.backends.offline import offline_backends
from itemflow.functions.prompts import CHAT_MODEL, EMBEDDING_MODEL
from itemflow.ingestion import RETRIED_STATUSES, Ingestion
from itemflow.operators.legacy import build_catalog_from_names, validate_stores
from itemflow.plans import (
    catalog,
    documents,
    ingest,
    items,
    learned,
    matching,
    replies,
    reports,
    resolution,
    streams,
)
from itemflow.schemas import (
    MAX_FILE_AGE_DAYS,
    MONITORED_EXTENSIONS,
    SIMILARITY_THRESHOLD,
)
from itemflow.session import get_session
from itemflow.sources.catalog_json import read_name_files
from itemflow.sources.database import ItemDatabase
from itemflow.sources.warehouse import Warehouse, copy_warehouse
from itemflow.streaming.ingest import FILES_PER_BATCH, ingest_landing_folder
from itemflow.streaming.runner import run_until_interrupted

FAILURE_STATUSES = (
    "too_old",
    "no_text",
    "extraction_failed",
    "no_items",
    "embedding_failed",
)
PLAN_MODULES = (
    ingest,
    streams,
    documents,
    replies,
    matching,
    resolution,
    catalog,
    items,
    reports,
    learned,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("itemflow").setLevel(logging.INFO)
    args.command(args)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: func
        for module in PLAN_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def _watch(args: argparse.Namespace) -> None:
    url = args.database_url
    query = ingest_landing_folder(
        _build_ingestion(args, args.max_age_days),
        args.landing,
        args.checkpoint or f"{args.warehouse}/_checkpoint",
        args.files_per_batch,
        None if args.once else args.trigger_interval,
        args.archive,
        ItemDatabase(get_session(), url) if url else None,
    )
    run_until_interrupted(query)


def _backfill(args: argparse.Namespace) -> None:
    _build_ingestion(args, max_age_days=None).run_folder(args.landing)


def _retry(args: argparse.Namespace) -> None:
    _build_ingestion(args, max_age_days=None).retry_folder(args.landing, args.statuses)


def _import_names(args: argparse.Namespace) -> None:
    spark = get_session()
    embedder = _build_backends(args).embedder
    stores_df = validate_stores(read_name_files(spark, args.names))
    if invalid_count := stores_df.filter("status = 'bad_names'").count():
        raise SystemExit(
            f"{invalid_count} files in {args.names} are not valid lists of names."
        )
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.start_catalog(build_catalog_from_names(stores_df, embedder), embedder)


def _consolidate(args: argparse.Namespace) -> None:
    source = Warehouse(get_session(), args.warehouse)
    source.recover()
    table_names = (source.catalog.name, source.items.name, source.report.name)
    copy_warehouse(source.spark, source.folder, args.new_warehouse, *table_names)


def _run(args: argparse.Namespace) -> None:
    spark, job = get_session(), jobs()[args.job]
    backend_kwargs = (
        _get_backend_kwargs(job, _build_backends(args)) if args.hosted else {}
    )
    result_df = job(spark, args.data_dir, **backend_kwargs, **dict(args.settings))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


def _get_backend_kwargs(
    job: Callable[..., DataFrame], backends: Backends
) -> dict[str, object]:
    """Return the backend keyword arguments the job accepts. Jobs that take `**kwargs` get `backends`."""
    signature = inspect.getfullargspec(job)
    available = {
        "backends": backends,
        "embedder": backends.embedder,
        "standardizer": backends.standardizer,
    }
    accepted = (
        ["backends"]
        if signature.varkw
        else [name for name in available if name in signature.kwonlyargs]
    )
    if not accepted:
        raise SystemExit(
            f"{job.__name__} calls no model, so --hosted has no meaning for it."
        )
    return {name: available[name] for name in accepted}


def _list_jobs(_args: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:34}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in jobs().items()
        )
    )


def _build_ingestion(args: argparse.Namespace, max_age_days: int | None) -> Ingestion:
    return Ingestion(
        Warehouse(get_session(), args.warehouse),
        _build_backends(args),
        args.threshold,
        args.extensions,
        max_age_days,
        args.approximate,
    )


def _build_backends(args: argparse.Namespace) -> Backends:
    if args.hosted:
        service = hosted.HttpService(args.base_url)
        models = (args.chat_model, args.embedding_model)
        return hosted.hosted_backends(service, *models, args.dimension)
    return replace(offline_backends(), pdf_reader=read_text_layer, ocr=read_picture)


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="itemflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    model_parser = _build_model_parser()
    parent_parsers = [_build_ingestion_parser(), model_parser]

    watch = subparsers.add_parser(
        "watch", parents=parent_parsers, help="ingest files as they arrive"
    )
    watch.add_argument("--checkpoint", help="default: _checkpoint in the warehouse")
    watch.add_argument("--archive", help="move ingested files to this folder")
    watch.add_argument(
        "--database-url", help="copy new item rows to this JDBC database"
    )
    watch.add_argument("--max-age-days", type=int, default=MAX_FILE_AGE_DAYS)
    watch.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    watch.add_argument("--trigger-interval", default="5 seconds")
    watch.add_argument(
        "--once", action="store_true", help="stop when the folder is worked off"
    )
    watch.set_defaults(command=_watch)

    backfill = subparsers.add_parser(
        "backfill", parents=parent_parsers, help="ingest files of any age, once"
    )
    backfill.set_defaults(command=_backfill)

    retry = subparsers.add_parser(
        "retry", parents=parent_parsers, help="ingest failed files again"
    )
    retry.add_argument(
        "--statuses", nargs="+", default=RETRIED_STATUSES, choices=FAILURE_STATUSES
    )
    retry.set_defaults(command=_retry)

    import_names = subparsers.add_parser(
        "import-names", parents=[model_parser], help="start a catalog from JSON"
    )
    import_names.add_argument(
        "names", help="an installation's JSON file of names, or a folder of them"
    )
    import_names.add_argument("warehouse")
    import_names.set_defaults(command=_import_names)

    consolidate = subparsers.add_parser(
        "consolidate", help="copy a warehouse into few large files"
    )
    consolidate.add_argument("warehouse")
    consolidate.add_argument("new_warehouse")
    consolidate.set_defaults(command=_consolidate)

    run = subparsers.add_parser(
        "run", parents=[model_parser], help="run a ready-made job on a folder of tables"
    )
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument("data_dir")
    run.add_argument("settings", nargs="*", type=_setting, metavar="SETTING=VALUE")
    run.add_argument(
        "--save", help="write the result here as Parquet instead of showing its start"
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _build_ingestion_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("landing", help="the folder of invoice files")
    parser.add_argument(
        "warehouse", help="the folder of catalog, item table and file report"
    )
    parser.add_argument("--threshold", type=float, default=SIMILARITY_THRESHOLD)
    parser.add_argument("--extensions", nargs="+", default=MONITORED_EXTENSIONS)
    parser.add_argument(
        "--approximate", action="store_true", help="search approximately"
    )
    return parser


def _build_model_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--hosted", action="store_true", help="call hosted models, not the rules"
    )
    parser.add_argument("--base-url", default=hosted.HttpService.base_url)
    parser.add_argument("--chat-model", default=CHAT_MODEL)
    parser.add_argument("--embedding-model", default=EMBEDDING_MODEL)
    parser.add_argument("--dimension", type=int, default=hosted.EMBEDDING_DIMENSION)
    return parser
