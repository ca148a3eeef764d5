"""Command-line interface: ``python -m textlens <command> ...``."""

import argparse
import inspect
import math
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from textlens import queries
from textlens.models.annotator import Annotator
from textlens.operators.selection import TOP_SCORES, Thresholds
from textlens.plans.collocations import run_collocation_job, select_from_saved_scores
from textlens.plans.reviews import run_review_job
from textlens.plans.staged import StagedCollocationJob
from textlens.scratch import scratch_scope
from textlens.session import build_session
from textlens.sources.ngram_files import READERS
from textlens.sources.stop_lists import built_in_stop_words
from textlens.sources.tables import SCHEMAS, read_word_list
from textlens.streaming.reviews import ReportService


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, validating its arguments before starting Spark."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    names = getattr(args, "names", None)
    if names and not len(args.files) == len(names) == len(set(names)):
        parser.error("--names takes a different name for each file")
    with scratch_scope():
        args.run(SparkSession.getActiveSession() or build_session(), args)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``textlens.queries`` functions that take ``(spark, data_dir)``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, func in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            if (
                func.__module__ == module_info.name
                and "data_dir" in func.__annotations__
            ):
                queries_by_name[name] = func
    return dict(sorted(queries_by_name.items()))


def _collocations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the strongest collocations of each decade of an n-gram corpus."""
    if args.stop_words:
        stop_words = read_word_list(spark, args.stop_words, "word string")
    else:
        stop_words = built_in_stop_words(spark, [args.language])
    job_args = (
        spark,
        {args.language: args.input},
        args.output,
        Thresholds(args.min_npmi, args.min_rel),
    )
    options = {
        "stop_words": stop_words,
        "file_format": args.format,
        "top_scores": args.top_scores,
    }
    if args.staged:
        StagedCollocationJob(*job_args, **options).run()
    else:
        run_collocation_job(*job_args, **options, keep_scores=args.keep_scores)


def _reselect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report collocations with other thresholds, from the scores that an earlier run kept."""
    thresholds = Thresholds(args.min_npmi, args.min_rel)
    select_from_saved_scores(
        spark, args.saved, args.output, thresholds, top_scores=args.top_scores
    )


def _reviews(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a summary and an HTML report for each JSON Lines file of reviews."""
    inputs = dict(zip(args.names, args.files)) if args.names else args.files
    run_review_job(spark, inputs, args.output, _annotator(spark, args))


def _watch_reviews(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the reports of the review files that have arrived in a folder since the last run."""
    service = ReportService(spark, args.inbox, args.output, _annotator(spark, args))
    service.start(args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on the input tables, and save its rows under OUTPUT/result."""
    query = available_queries()[args.name]
    options = {"output": args.output} if "output" in query.__annotations__ else {}
    query(spark, args.data, **options).write.parquet(f"{args.output}/result")


def _annotator(spark: SparkSession, args: argparse.Namespace) -> Annotator:
    def load_component(
        model_path: str | None, word_list_path: str | None, table_name: str
    ) -> DataFrame | PipelineModel:
        if model_path:
            return PipelineModel.load(model_path)
        return read_word_list(spark, word_list_path, SCHEMAS[table_name])

    return Annotator(
        load_component(args.sentiment_model, args.lexicon, "sentiment_lexicon"),
        load_component(args.tagger_model, args.gazetteer, "gazetteer"),
    )


def _number(text: str) -> float:
    try:
        value = float(text)
    except ValueError:
        value = math.nan
    if math.isnan(value):
        raise argparse.ArgumentTypeError(f"{text!r} is not a number")
    return value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="textlens")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.set_defaults(run=handler)
        return subparser

    collocations = add_command("collocations", _collocations)
    reselect = add_command("reselect", _reselect)
    for subparser in (collocations, reselect):
        subparser.add_argument(
            "min_npmi", type=_number, help="lowest score that passes"
        )
        subparser.add_argument(
            "min_rel", type=_number, help="lowest share of its decade's scores"
        )
        subparser.add_argument(
            "--top-scores", type=int, default=TOP_SCORES, help="scores per decade"
        )
    collocations.add_argument("--input", required=True, help="folder of raw records")
    collocations.add_argument(
        "--language", default="heb", help="corpus code (default: heb)"
    )
    collocations.add_argument("--format", choices=READERS, default="sequencefile")
    collocations.add_argument(
        "--stop-words", help="file with a word per line (default: built-in list)"
    )
    mode_group = collocations.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--staged", action="store_true", help="store each stage, resume on rerun"
    )
    mode_group.add_argument(
        "--keep-scores", action="store_true", help="save all scores for reselect"
    )
    reselect.add_argument(
        "--saved", required=True, help="output folder of the earlier run"
    )

    reviews = add_command("reviews", _reviews)
    watch = add_command("watch-reviews", _watch_reviews)
    for subparser in (reviews, watch):
        scorer_group = subparser.add_mutually_exclusive_group(required=True)
        scorer_group.add_argument("--lexicon", help="lines of word<TAB>weight")
        scorer_group.add_argument(
            "--sentiment-model", help="folder of a saved sentiment model"
        )
        tagger_group = subparser.add_mutually_exclusive_group(required=True)
        tagger_group.add_argument("--gazetteer", help="lines of word<TAB>entity type")
        tagger_group.add_argument(
            "--tagger-model", help="folder of a saved entity tagger"
        )
    reviews.add_argument(
        "files", nargs="+", help="JSON Lines files, or folders of them"
    )
    reviews.add_argument(
        "--names", nargs="+", help="a name for the outputs of each file"
    )
    watch.add_argument("inbox", help="folder into which review files are moved")
    watch.add_argument("--every", help="keep running at an interval such as '1 minute'")

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=available_queries(), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    return parser
