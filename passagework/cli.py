"""The command line. Every command can be scheduled: it exits non-zero on failure and resumes."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework import plans
from passagework.functions.chunking import CURRENT_SETTINGS, ChunkSettings
from passagework.functions.formatting import format_hit
from passagework.jobs.application import Application
from passagework.jobs.index_upkeep import StaleIndexError, wait_until_online
from passagework.models.chat_endpoint import ChatEndpoint
from passagework.models.onnx_embedder import OnnxEmbedder
from passagework.operators.generation import DEFAULT_GENERATION_CONFIG, Generation
from passagework.session import build_session
from passagework.sources.files import (
    DEFAULT_TEMP_FILE_PATTERN,
    scan_hidden_files,
    scan_files,
)
from passagework.streaming.ingestion import DEFAULT_TRIGGER_INTERVAL

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("passagework").setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except (AnalysisException, FileNotFoundError, StaleIndexError, ValueError) as error:
        raise SystemExit(f"passagework: {error}") from error


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """The ready-made queries by name."""
    modules = (import_module(f"{plans.__name__}.{name}") for name in plans.__all__)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if "data_dir" in inspect.signature(function).parameters
    }


def run(spark: SparkSession, options: Namespace) -> None:
    """Ingest new files, sync the index and answer new questions."""
    questions = spark.read.parquet(options.questions)
    app = _build_application(spark, options)
    app.refresh(*_read_landing_files(spark, options))
    app.answer(questions, options.retry_failed)


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Ingest new files and sync the index; the job to schedule hourly."""
    _build_application(spark, options).refresh(*_read_landing_files(spark, options))


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Append the chunks of new files to the chunk table."""
    files, hidden = _read_landing_files(spark, options)
    _build_application(spark, options).ingestion.start(
        files, options.every, hidden
    ).awaitTermination()


def sync(spark: SparkSession, options: Namespace) -> None:
    """Bring the index up to date with the chunk table."""
    app = _build_application(spark, options)
    app.sync(options.full)
    if options.every:
        app.start_syncing(options.every).awaitTermination()


def status(spark: SparkSession, options: Namespace) -> None:
    """Print, as JSON, how the index compares with the chunk table."""
    check = _build_application(spark, options).status
    found = check() if options.wait is None else wait_until_online(check, options.wait)
    print(json.dumps(asdict(found)))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Fold the changes of earlier syncs into the indexes; a job for quiet hours."""
    _build_application(spark, options).compact()


def answer(spark: SparkSession, options: Namespace) -> None:
    """Answer new questions from the index."""
    _build_application(spark, options).answer(
        spark.read.parquet(options.questions), options.retry_failed
    )


def serve(spark: SparkSession, options: Namespace) -> None:
    """Respond to new JSON requests from the index."""
    _build_application(spark, options).serve(
        spark.read.parquet(options.requests), options.retry_failed
    )


def search(spark: SparkSession, options: Namespace) -> None:
    """Print the best passages for one question."""
    app = _build_application(spark, options)
    columns = options.columns or ("source", "content")
    hits = app.single_search().search(options.text, columns, app.answerer.k)
    if options.columns:
        shown = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    else:
        shown = format_hit(F.col("score"), F.col("source"), F.col("content"))
    for _, text in sorted(hits.select("rank", shown).collect()):
        print(text)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    function = get_named_queries()[options.name]
    parameters = inspect.signature(function).parameters
    given = _build_model_kwargs(options) | _get_provided_options(
        options, "work_dir", "k", "max_tokens", "temperature"
    )
    if "max_tokens" not in parameters and "generation" in parameters:
        given = _with_generation_settings(given, parameters["generation"].default)
    if unused := given.keys() - parameters.keys():
        raise SystemExit(f"{options.name} takes no {', '.join(sorted(unused))}")
    required = {name for name, p in parameters.items() if p.kind is p.KEYWORD_ONLY}
    if required - given.keys():
        raise SystemExit(
            f"{options.name} needs a model; see --onnx-model and --chat-endpoint"
        )
    result = function(spark, options.data, **given)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _read_landing_files(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame]:
    """The stream of the input folder's files, and those that no stream can see."""
    folder = options.input
    unfinished = options.unfinished
    files = scan_files(
        spark, folder, True, unfinished, maxBytesPerTrigger=options.batch_bytes
    )
    return files, scan_hidden_files(spark, folder, unfinished)


def _build_application(spark: SparkSession, options: Namespace) -> Application:
    given = _build_model_kwargs(options) | _get_provided_options(
        options, "k", "max_tokens", "temperature"
    )
    return Application(
        spark,
        options.output.rstrip("/"),
        options.progress,
        settings=ChunkSettings(options.chunk_size, options.overlap),
        chunk_table_name=options.table,
        approximate=options.approximate,
        **_with_generation_settings(given, DEFAULT_GENERATION_CONFIG),
    )


def _get_provided_options(options: Namespace, *names: str) -> dict[str, object]:
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def _with_generation_settings(
    given: dict[str, object], default: object
) -> dict[str, object]:
    """Move output tokens and temperature from the keyword arguments into their `generation`."""
    settings = {
        name: given[name] for name in given.keys() & {"max_tokens", "temperature"}
    }
    generation = given.get("generation", default)
    if not (settings and isinstance(generation, Generation)):
        return given
    others = {name: value for name, value in given.items() if name not in settings}
    return others | {"generation": replace(generation, **settings)}


def _build_model_kwargs(options: Namespace) -> dict[str, object]:
    """The keyword arguments for the models that replace the offline defaults."""
    models = {}
    if options.onnx_model:
        models["embedder"] = OnnxEmbedder(*options.onnx_model, pooling=options.pooling)
    if options.chat_endpoint:
        endpoint = ChatEndpoint(
            *options.chat_endpoint, key_variable=options.key_variable
        )
        models["generation"] = Generation(endpoint, concurrency=options.concurrency)
    return models


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="passagework", description="Answer questions from documents."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        summary = command.__doc__
        sub = commands.add_parser(command.__name__, help=summary, description=summary)
        sub.set_defaults(command=command)
        for add_options in (*option_groups, _model_options):
            add_options(sub)
        return sub

    add(run, _landing_options, _question_options, _retry_options, _application_options)
    add(refresh, _landing_options, _application_options)
    add(ingest, _landing_options, _interval_options, _application_options)
    add(sync, _interval_options, _application_options).add_argument(
        "--full",
        action="store_true",
        help="compare all keys, and repair an index that has drifted",
    )
    add(status, _application_options).add_argument(
        "--wait",
        type=float,
        metavar="SECONDS",
        help="wait for ONLINE; fail on FAILED or timeout",
    )
    add(compact, _application_options)
    add(answer, _question_options, _retry_options, _application_options)
    add(serve, _retry_options, _application_options).add_argument(
        "--requests", required=True, help="Parquet table with request_id and body"
    )
    add(search, _search_options, _application_options)
    add(query, _query_options)
    return parser


def _landing_options(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="folder tree of documents")
    parser.add_argument(
        "--batch-bytes", default=str(100 << 30), help="bytes of files per commit"
    )
    parser.add_argument(
        "--unfinished",
        default=DEFAULT_TEMP_FILE_PATTERN,
        help="pattern of paths to skip (%(default)s)",
    )


def _retry_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--retry-failed", action="store_true", help="ask failed calls again"
    )


def _search_options(parser: ArgumentParser) -> None:
    parser.add_argument("text", help="the question")
    parser.add_argument(
        "--columns", nargs="+", help="print these chunk columns, as JSON lines"
    )


def _interval_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        nargs="?",
        const=DEFAULT_TRIGGER_INTERVAL,
        help="keep running at an interval (%(const)s)",
    )


def _question_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--questions", required=True, help="Parquet table with query_id and query"
    )


def _application_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder for chunks, index and answers"
    )
    parser.add_argument(
        "--progress", help="folder for the streams' progress (OUTPUT/progress)"
    )
    parser.add_argument(
        "--table", help="the chunk table's NAMESPACE.NAME in the catalog"
    )
    parser.add_argument(
        "--chunk-size", type=int, default=CURRENT_SETTINGS.size, help="in words"
    )
    parser.add_argument(
        "--overlap", type=int, default=CURRENT_SETTINGS.overlap, help="in words"
    )
    parser.add_argument(
        "--approximate", action="store_true", help="keep and use a search index"
    )


def _query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--work", dest="work_dir", help="folder for the tables that it stores"
    )
    parser.add_argument(
        "--save", help="new Parquet folder for the result; else it is shown"
    )


def _model_options(parser: ArgumentParser) -> None:
    parser.add_argument("-k", type=int, help="passages per question")
    parser.add_argument("--max-tokens", type=int, help="output tokens per answer")
    parser.add_argument("--temperature", type=float, help="of the generator")
    models = parser.add_argument_group("models in place of the offline defaults")
    models.add_argument(
        "--onnx-model", nargs=2, metavar=("FOLDER", "MODEL_ID"), help="embedder"
    )
    models.add_argument("--pooling", choices=("mean", "first"), default="mean")
    models.add_argument(
        "--chat-endpoint", nargs=2, metavar=("URL", "MODEL"), help="generator"
    )
    models.add_argument(
        "--key-variable", help="environment variable with the endpoint's token"
    )
    models.add_argument(
        "--concurrency", type=int, default=1, help="endpoint calls per task"
    )
