"""Count entity mentions per site in web archives and model site-entity affinity."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from webentities.operators.affinity.model import SOLVERS, AlsSettings
from webentities.operators.reading import ReadOptions
from webentities.plans import archives, crawl, history, profiles, tagging, training
from webentities.plans.catalog import table_jobs
from webentities.plans.crawl import CrawlSettings
from webentities.session import build_session
from webentities.sources.archives import Archives, audit_folder
from webentities.sources.crfsuite import import_crfsuite_dump
from webentities.sources.models import load_model
from webentities.sources.record_index import index_records
from webentities.sources.taggers import save_tagger
from webentities.sources.workspace import has_checkpoint_dir, temporary_tables
from webentities.streaming.crawl import CrawlCounts
from webentities.streaming.job import StreamJob, read_table_stream
from webentities.streaming.mentions import (
    DailyEntityCounts,
    FirstMentions,
    PageAffinity,
    SiteCounts,
)
from webentities.streaming.records import ArticleTexts, RequestResponsePairs

# Jobs for the stream command: name -> (job class, source table).
_STREAM_JOBS = {
    "article_texts": (ArticleTexts, "archive_records"),
    "fetch_pairs": (RequestResponsePairs, "archive_records"),
    "site_counts": (SiteCounts, "entity_mentions"),
    "daily_entity_counts": (DailyEntityCounts, "entity_mentions"),
    "first_sightings": (FirstMentions, "entity_mentions"),
    "page_affinity": (PageAffinity, "entity_mentions"),
}

Command = Callable[[SparkSession, Namespace], DataFrame | None]
AddCommand = Callable[..., ArgumentParser]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so the process exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("webentities").setLevel(logging.INFO)
    spark = build_session()
    with temporary_tables(spark):
        result = options.command(spark, options)
        if result is not None and options.save:
            result.write.save(options.save, options.format, header=True)
        elif result is not None:
            result.show(truncate=60)


def _predict(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count entities in archives, train and evaluate a model, and save the counts and predictions."""
    als = AlsSettings(
        options.rank,
        options.iterations,
        options.regularisation,
        options.seed,
        options.solver,
    )
    return crawl.model_crawl(spark, replace(_crawl_settings(spark, options), als=als))


def _count(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count entities per site in archives and save the counts as sorted text lines."""
    return crawl.count_crawl(spark, _crawl_settings(spark, options))


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the stored counts table with archives added since the last merge."""
    return crawl.merge_new_files(spark, _crawl_settings(spark, options))


def _watch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Continuously update the stored counts table as new archives arrive."""
    return _run_stream_job(CrawlCounts(spark, _crawl_settings(spark, options)), options)


def _profile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the output rows of each pipeline stage, from files to ratings."""
    return profiles.stage_row_counts(spark, _crawl_settings(spark, options))


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate each archive file and report its record count."""
    settings = _crawl_settings(spark, options)
    return audit_folder(spark, settings.archive_folder, settings.file_prefix)


def _index(spark: SparkSession, options: Namespace) -> DataFrame:
    """Index each record's offset in its archive file so it can be read without a scan."""
    settings = _crawl_settings(spark, options)
    return index_records(
        Archives.find(spark, settings.archive_folder, settings.file_prefix)
    )


def _repack(spark: SparkSession, options: Namespace) -> DataFrame:
    """Copy all valid records from a folder of archives into new, evenly sized archives."""
    return archives.repack_folder(
        spark, options.archives, options.output, options.target_bytes
    )


def _merge_history(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge the saved counts of all completed runs into one history per site and entity."""
    return history.merge_saved_runs(spark, _crawl_settings(spark, options).prefix)


def _report_costs(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report time, task, shuffle and spill metrics for each phase of a completed run."""
    return profiles.phase_costs(spark, options.event_log)


def _tagger(spark: SparkSession, options: Namespace) -> None:
    """Build and save a tagger for the crawl commands from a weights table, labelled text or a CRFsuite model."""
    if options.crfsuite:
        save_tagger(import_crfsuite_dump(spark, options.source), options.folder)
    elif options.train:
        training.train_and_save_tagger(
            spark, options.source, options.folder, options.for_news
        )
    else:
        tagging.publish_tagger(spark, options.source, options.folder)


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one job on the Parquet tables in a data folder."""
    job = table_jobs()[options.job]
    parameters = dict(options.set)
    if "output" in inspect.signature(job).parameters:
        parameters.setdefault("output", options.output)
    return job(spark, options.data_dir, **parameters)


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a streaming job on Parquet files of records or mentions as they arrive in a folder."""
    job_class, table = _STREAM_JOBS[options.job]
    models = [load_model(spark, options.model)] if job_class is PageAffinity else []
    stream = read_table_stream(spark, options.inbox, table, options.max_batch_bytes)
    return _run_stream_job(job_class(stream, options.folder, *models), options)


def _run_stream_job(job: StreamJob, options: Namespace) -> DataFrame:
    if options.once:
        job.catch_up()
    else:
        job.run()
    return job.result()


def _crawl_settings(spark: SparkSession, options: Namespace) -> CrawlSettings:
    """Build crawl settings from CLI options, and use them to set the session's checkpoint directory if unset."""
    checkpoint_configured = has_checkpoint_dir(spark)
    settings = CrawlSettings(
        prefix=options.prefix,
        repartition_factor=options.repartition_factor,
        archives=options.archives,
        tagger=options.tagger,
        checkpoint=options.checkpoint
        or (None if checkpoint_configured else "checkpoint"),
        file_prefix=options.file_prefix,
        reading=ReadOptions(
            options.declared_encodings, options.article_only, options.treebank_tokens
        ),
    )
    if not checkpoint_configured:
        spark.sparkContext.setCheckpointDir(settings.checkpoint_folder(spark))
    return settings


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("webentities", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str, command: Command, *parents: ArgumentParser, **kwargs: object
    ) -> ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents, **kwargs
        )
        subparser.set_defaults(command=command)
        return subparser

    _add_crawl_commands(add)
    _add_table_commands(add)
    return parser


def _add_crawl_commands(add: AddCommand) -> None:
    parents = (_crawl_arguments(), _result_arguments())
    predict = add("predict", _predict, *parents)
    for name in ("rank", "iterations", "regularisation", "seed"):
        default = getattr(AlsSettings(), name)
        predict.add_argument(
            f"--{name}",
            type=type(default),
            default=default,
            help="of the model (%(default)s)",
        )
    predict.add_argument(
        "--solver",
        choices=SOLVERS,
        default=SOLVERS[0],
        help="split suits very large sites",
    )
    add("count", _count, *parents)
    add("merge", _merge, *parents)
    add("watch", _watch, *parents, _stream_arguments())
    add("profile", _profile, *parents)
    add("audit", _audit, *parents)
    add("history", _merge_history, *parents)
    add("index", _index, *parents)
    repack = add("repack", _repack, _result_arguments())
    repack.add_argument("archives", help="folder of archive files")
    repack.add_argument(
        "output", help="folder that receives the new archives and the table of moves"
    )
    repack.add_argument(
        "--target-bytes",
        type=int,
        default=1 << 30,
        help="plain bytes per new file (%(default)s)",
    )
    costs = add("costs", _report_costs, _result_arguments())
    costs.add_argument(
        "event_log", help="the run's file or folder in spark.eventLog.dir"
    )


def _add_table_commands(add: AddCommand) -> None:
    tagger = add("tagger", _tagger)
    tagger.add_argument(
        "source",
        help="data folder with tagger_weights, unless an option says otherwise",
    )
    tagger.add_argument("folder", help="new folder for the tagger")
    mode = tagger.add_mutually_exclusive_group()
    mode.add_argument(
        "--train",
        action="store_true",
        help="train on the source's labeled_tokens and word_clusters",
    )
    mode.add_argument(
        "--crfsuite",
        action="store_true",
        help="the source is a file written by crfsuite dump",
    )
    tagger.add_argument(
        "--for-news",
        action="store_true",
        help="train with five-word context and the text_rules",
    )

    jobs = table_jobs()
    listing = "\n".join(
        f"  {name:28} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    run = add(
        "run",
        _run,
        _result_arguments(),
        epilog=f"jobs:\n{listing}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    run.add_argument("job", choices=jobs, metavar="job", help="one of the jobs below")
    run.add_argument("data_dir", help="folder of tables, each stored as <name>.parquet")
    run.add_argument(
        "--output",
        metavar="FOLDER",
        help="where the job writes its own files (spark.checkpoint.dir)",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a parameter, such as k=20",
    )

    stream = add("stream", _stream, _result_arguments(), _stream_arguments())
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument("inbox", help="folder in which the files land")
    stream.add_argument("folder", help="folder for the job's tables and checkpoints")
    stream.add_argument(
        "--max-batch-bytes",
        type=int,
        help="cut what has landed into batches of this size",
    )
    stream.add_argument(
        "--model",
        default="model",
        help="folder of the saved model for page_affinity (%(default)s)",
    )


def _crawl_arguments() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    defaults = CrawlSettings()
    positionals = {
        "prefix": "folder or URL that receives the results; relative paths below start from it",
        "repartition_factor": "tagging tasks per gigabyte of archives",
        "archives": "folder of archive files",
        "tagger": "folder of a saved tagger",
    }
    for name, help_text in positionals.items():
        default = getattr(defaults, name)
        parser.add_argument(
            name,
            nargs="?",
            type=type(default),
            default=default,
            help=f"{help_text} ({default})",
        )
    parser.add_argument(
        "checkpoint",
        nargs="?",
        help="folder for mentions (spark.checkpoint.dir, else checkpoint)",
    )
    parser.add_argument(
        "--file-prefix",
        default=defaults.file_prefix,
        help="how input names start (%(default)s)",
    )
    parser.add_argument(
        "--declared-encodings",
        action="store_true",
        help="inflate and decode pages as they declare",
    )
    parser.add_argument(
        "--article-only",
        action="store_true",
        help="leave out teasers and readers' comments",
    )
    parser.add_argument(
        "--treebank-tokens", action="store_true", help="tokenise for a newswire tagger"
    )
    return parser


def _result_arguments() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result instead of showing its first rows",
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "json", "csv"),
        default="parquet",
        help="of the saved result",
    )
    return parser


def _stream_arguments() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--once",
        action="store_true",
        help="stop when all files that have landed are processed",
    )
    return parser


def _parse_parameter(assignment: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, value = assignment.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
