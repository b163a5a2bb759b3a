"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodmill.jobs import (
    customers,
    loading,
    post_store,
    preparation,
    recommendations,
    reports,
    scoring,
    training,
)
from moodmill.plans import catalog
from moodmill.session import build_session
from moodmill.storage.collection import compact_collection
from moodmill.storage.runs import Run
from moodmill.streaming import classifier, landing, monitors, relay, upserts
from moodmill.streaming.runner import await_totals

JOBS = (
    loading.load_archives,
    loading.extract_posts,
    loading.audit_archives,
    loading.load_post_files,
    loading.load_feed,
    loading.load_ratings,
    loading.load_titles,
    loading.load_readings,
    preparation.split_posts,
    preparation.build_vocabulary,
    preparation.build_count_vectors,
    preparation.build_tfidf_vectors,
    preparation.learn_idf,
    preparation.number_labels,
    training.train_hashed_model,
    training.tune_hashed_model,
    training.train_and_test_on_files,
    training.train_hashed_model_with_idf,
    training.update_hashed_model,
    training.train_word_model,
    training.train_word_model_on_archives,
    training.train_tfidf_bayes,
    training.train_tfidf_forest,
    scoring.classify_test_posts,
    scoring.report_on_test_posts,
    scoring.classify_with_idf,
    scoring.classify_with_tfidf,
    scoring.classify_archived_posts,
    post_store.search_and_store,
    post_store.rescore_store,
    post_store.export_store,
    post_store.push_store,
    compact_collection,
    relay.filter_feed,
    relay.relay_feed,
    relay.parse_lines,
    classifier.classify_lines,
    classifier.classify_feed,
    classifier.classify_socket,
    landing.classify_landed_files,
    monitors.summarize_minutes,
    monitors.track_keywords,
    monitors.count_live_words,
    monitors.list_unknown_words,
    customers.create_customers,
    customers.maintain_customers,
    customers.find_customers,
    customers.sort_customers,
    upserts.upsert_customers,
    reports.count_words,
    reports.count_ratings,
    reports.list_lowest_rated,
    reports.find_min_temperatures,
    recommendations.train_factors,
    recommendations.refresh_factors,
    recommendations.recommend_from_factors,
    recommendations.recommend_to_user,
    recommendations.recommend_to_everyone,
    recommendations.evaluate_factors,
    catalog.run_query,
)


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    options = {"type": parameter.annotation}
    if item_types := get_args(parameter.annotation):
        options = {"type": item_types[0], "nargs": "+"}
    if parameter.default is parameter.empty:
        return options | {"required": True}
    return options | {"default": parameter.default, "help": "default: %(default)s"}


def _add_command(subparsers, job: Callable) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    subparser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is not SparkSession:
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **_get_argument_options(parameter)
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="moodmill")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        _add_command(subparsers, job)
    return parser


def _format_result(result: Run | list[Run] | StreamingQuery | None) -> object:
    if isinstance(result, list):
        return [_format_result(run) for run in result]
    if isinstance(result, Run):
        return {"folder": result.folder, **result.summary}
    return await_totals(result) if result else {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its output location and summary metrics as JSON."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moodmill").setLevel(logging.INFO)
    spark = build_session(f"moodmill {job.__name__}")
    try:
        print(json.dumps(_format_result(job(spark, **options))))
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"moodmill: {error}\n")
