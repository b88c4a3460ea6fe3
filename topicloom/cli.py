"""The command line: folder-to-folder commands, and ``run`` for any job on the input tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from topicloom import plans, streaming
from topicloom.operators.articles import Extraction
from topicloom.operators.kmeans import KMeansSettings
from topicloom.plans import (
    classification,
    cluster_reports,
    dumps,
    ingestion,
    models,
    training,
)
from topicloom.plans.line_index import (
    index_folder,
    read_indexed_lines,
    find_duplicate_deliveries,
)
from topicloom.session import build_session
from topicloom.sources import files
from topicloom.sources.dumps import MIN_FILE_BYTES, ArticleFiles
from topicloom.sources.page_store import NoPageStore
from topicloom.sources.registry import ModelUnavailable, Registry
from topicloom.streaming.line_index import (
    NoLineIndex,
    look_up_post_locations,
    watch_and_index,
)
from topicloom.streaming.pages import look_up_title
from topicloom.streaming.posts import watch_folder
from topicloom.streaming.runner import Pace
from topicloom.workspace import save, scratch_scope

SIZE_UNITS = {"": 1, "K": 1024, "M": 1024 * 1024}


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of ``(spark, data_dir)`` in the job packages that give a DataFrame."""

    def is_job(member: object) -> bool:
        if not inspect.isfunction(member) or member.__name__.startswith("_"):
            return False
        signature = inspect.signature(member)
        required = [
            name for name, it in signature.parameters.items() if it.default is it.empty
        ]
        return (
            required == ["spark", "data_dir"]
            and signature.return_annotation == "DataFrame"
        )

    modules = (
        importlib.import_module(found.name)
        for package in (plans, streaming)
        for found in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return dict(job for module in modules for job in inspect.getmembers(module, is_job))


def file_size(text: str) -> int:
    """Bytes from ``600000``, ``500K`` or ``2M``."""
    found = re.fullmatch(r"(\d+)([KM]?)", text.upper())
    size = int(found[1]) * SIZE_UNITS[found[2]] if found else 0
    if size < MIN_FILE_BYTES:
        raise argparse.ArgumentTypeError(
            f"give bytes, K or M; at least {MIN_FILE_BYTES // 1024}K"
        )
    return size


def convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert a folder of JSON lines to a table of posts and a quarantine."""
    return ingestion.convert_folder(spark, args.landing_dir, args.out_dir, args.offsets)


def index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give every line of a landing folder its file and byte offset, and quarantine the bad ones."""
    return index_folder(spark, args.landing_dir, args.out_dir)


def watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert the new files of a landing folder, keeping each post once."""
    return watch_folder(
        spark,
        args.landing_dir,
        args.out_dir,
        _trigger_settings_from_args(args),
        args.offsets,
    )


def watch_index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the lines of a landing folder's new files to an index in which posts can be traced."""
    return watch_and_index(
        spark, args.landing_dir, args.out_dir, _trigger_settings_from_args(args)
    )


def trace(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print the file, line number and byte offset of every delivery of some posts."""
    ids = spark.createDataFrame(zip(args.post_id), "post_id long")
    places = look_up_post_locations(ids, args.index_dir)
    if args.landing_dir:
        places = read_indexed_lines(places, args.landing_dir)
    for it in places.orderBy("post_id", "file_name", "line_no").toLocalIterator():
        print(f"{it.post_id}\t{it.file_name}\tline {it.line_no}\tbyte {it.byte_offset}")
        if args.landing_dir:
            print(f"\t{it.raw_line or '(no longer there)'}")
    return places


def repeats(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the original lines of the posts that landed more than once in an indexed folder."""
    places = spark.read.parquet(f"{args.index_dir}/index")
    return save(find_duplicate_deliveries(places, args.landing_dir), args.out_dir)


def retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train on a landing folder, and publish the model to a registry."""
    settings = KMeansSettings(args.clusters, args.iterations, args.seed)
    return training.recluster_folder(
        spark, args.landing_dir, args.registry_dir, settings
    )


def classify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Classify the posts of a landing folder with a registry's current model."""
    return classification.classify_folder(
        spark, args.landing_dir, args.registry_dir, args.out_dir
    )


def describe(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the weighted words of each cluster of a registry's current model as JSON."""
    model = Registry(spark, args.registry_dir).current_model()
    return cluster_reports.describe_model(model, args.out_dir)


def export_ids(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the cluster ids of each generation in the model tables as text."""
    return models.export_centroid_ids(spark, args.model_dir, args.out_dir)


def extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract the articles of a folder of XML dump files."""
    extraction = Extraction(
        args.url_prefix, tuple(args.namespace), args.links, args.sections
    )
    layout = ArticleFiles(args.file_size, args.compress)
    return dumps.extract_dump_folder(
        spark, args.dump_dir, args.out_dir, extraction, layout
    )


def import_articles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a folder of extracted article files into a table, and quarantine broken elements."""
    return dumps.import_article_folder(spark, args.docs_dir, args.out_dir)


def show_articles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print some articles of a packed folder, reading only their own bytes of its files."""
    ids = spark.createDataFrame(zip(args.page_id), "page_id long")
    articles = dumps.fetch_articles(ids, args.packed_dir)
    for it in articles.orderBy("path", "byte_offset").toLocalIterator():
        print(f"{it.path}\tbyte {it.byte_offset}")
        print(
            "(no longer there)" if it.page_id is None else f"{it.title}\n\n{it.body}\n"
        )
    return articles


def look_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print the plain text that one title leads to in a page store, or why there is none."""
    answers = look_up_title(spark, args.store_dir, args.title)
    answer = answers.first()
    print(answer["text"] or "" if answer["status"] == "resolved" else answer["status"])
    return answers


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job on a folder of input tables, and write its rows as the next table "result-N"."""
    job = discover_table_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    options = ("registry_dir", "store_dir", "summary", "in_context")
    chosen = {name: vars(args)[name] for name in options if vars(args)[name]}
    if unknown := chosen.keys() - parameters:
        raise SystemExit(f"topicloom: {args.job} takes no {', '.join(sorted(unknown))}")
    offered = {
        "out_dir": args.out_dir,
        "pace": _trigger_settings_from_args(args),
        **chosen,
    }
    taken = {name: offered[name] for name in offered.keys() & parameters}
    paths = (f"{args.out_dir}/result-{number}" for number in count(1))
    unused = next(path for path in paths if not files.exists(spark, path))
    return save(job(spark, args.data_dir, **taken), unused)


def _trigger_settings_from_args(args: argparse.Namespace) -> Pace:
    return Pace(args.every, args.files_per_batch)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="topicloom", description="Topic clustering on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(action: Callable, *positionals: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for positional in positionals:
            if positional == "job":
                jobs = sorted(discover_table_jobs())
                command.add_argument(
                    "job", choices=jobs, metavar="job", help=", ".join(jobs)
                )
            else:
                command.add_argument(positional)
        return command

    watching = add(watch, "landing_dir", "out_dir")
    for command in (add(convert, "landing_dir", "out_dir"), watching):
        command.add_argument(
            "--offsets", action="store_true", help="give bad lines byte offsets"
        )
    add(index, "landing_dir", "out_dir")
    command = add(trace, "index_dir")
    command.add_argument("post_id", type=int, nargs="+")
    command.add_argument(
        "--landing-dir", help="also print each line as it lies in this folder"
    )
    add(repeats, "landing_dir", "index_dir", "out_dir")
    add(import_articles, "docs_dir", "out_dir")
    add(show_articles, "packed_dir").add_argument("page_id", type=int, nargs="+")
    add(classify, "landing_dir", "registry_dir", "out_dir")
    add(describe, "registry_dir", "out_dir")
    add(export_ids, "model_dir", "out_dir")
    add(look_up, "store_dir", "title")

    any_job = add(run, "job", "data_dir", "out_dir")
    any_job.add_argument(
        "--registry-dir", help="serve this registry's model, not the model tables"
    )
    any_job.add_argument(
        "--store-dir", help="keep the page store here, where jobs can share it"
    )
    any_job.add_argument(
        "--summary", choices=["keywords", "phrases"], help="what fact posts hold"
    )
    any_job.add_argument(
        "--in-context", action="store_true", help="tag words by their context"
    )
    for command in (watching, add(watch_index, "landing_dir", "out_dir"), any_job):
        command.add_argument(
            "--every", help='keep a stream running, as in "30 seconds"'
        )
        command.add_argument(
            "--files-per-batch", type=int, help="the most files in a micro-batch"
        )

    command = add(retrain, "landing_dir", "registry_dir")
    command.add_argument("--clusters", type=int, default=KMeansSettings.k)
    command.add_argument("--iterations", type=int, default=KMeansSettings.iterations)
    command.add_argument("--seed", type=int, default=KMeansSettings.seed)

    command = add(extract, "dump_dir", "out_dir")
    command.add_argument("--url-prefix", default=Extraction.url_prefix)
    command.add_argument("--file-size", type=file_size, default=ArticleFiles.max_bytes)
    command.add_argument("--compress", action="store_true", help="write bzip2 files")
    command.add_argument("--links", action="store_true", help="keep links as HTML")
    command.add_argument(
        "--sections", action="store_true", help="keep headings and lists as HTML"
    )
    command.add_argument(
        "--namespace", action="append", default=[], help="accept its pages too"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        with scratch_scope():
            print(f"{args.action(build_session(), args).count()} rows")
    except (AnalysisException, ModelUnavailable, NoLineIndex, NoPageStore) as error:
        raise SystemExit(f"topicloom: {error}") from error
