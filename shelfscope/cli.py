"""CLI that exposes each job and query as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql.streaming import StreamingQuery

from shelfscope.jobs import (
    all_reports,
    catalog_reports,
    catalog_tables,
    catalog_upsert,
    encoders,
    ingest,
    model_reports,
    profile_refresh,
    repair,
    review_reports,
    training,
)
from shelfscope.operators.embeddings import DEFAULT_SETTINGS, WordSettings
from shelfscope.plans.directory import all_queries
from shelfscope.schemas import InputError
from shelfscope.session import build_session
from shelfscope.sources.store import save_table
from shelfscope.streaming import predictions, reviews
from shelfscope.streaming.runner import Pace

COMMANDS = (
    review_reports.reviewer_report,
    review_reports.product_review_count_report,
    review_reports.quality_audit,
    review_reports.delivery_reports,
    catalog_reports.catalog_overview,
    catalog_reports.rating_report,
    catalog_reports.sales_rank_report,
    catalog_reports.neighbor_report,
    catalog_reports.imputation_report,
    model_reports.title_embedding_report,
    model_reports.category_encoding_report,
    model_reports.rating_model_report,
    model_reports.model_selection_report,
    all_reports.run_all_reports,
    ingest.ingest_reviews,
    ingest.ingest_products,
    ingest.validate_deliveries,
    repair.repair_inputs,
    catalog_upsert.upsert_catalog,
    profile_refresh.refresh_reviewer_profiles,
    catalog_tables.decode_products,
    catalog_tables.prepare_titles,
    catalog_tables.build_feature_table,
    training.train_word_vectors,
    training.embed_titles,
    training.find_synonyms,
    encoders.train_encoders,
    encoders.encode_products,
    encoders.fit_and_encode,
    training.build_model_inputs,
    training.train_tree,
    training.predict_ratings,
    training.train_catalog_model,
    training.rate_products,
    reviews.stream_review_files,
    reviews.stream_review_records,
    reviews.stream_profiles,
    reviews.stream_ratings,
    reviews.stream_missing_products,
    reviews.stream_missing_values,
    predictions.stream_predictions,
)

_OPTION_HELP = {
    "reviews": "the reviews",
    "products": "the catalogue",
    "titles": "the table of product titles and categories",
    "train": "training examples",
    "test": "test examples",
    "examples": "the examples to score",
    "records": "delivered CSV files, or a table of their records",
    "files": "the folder in which CSV files arrive",
    "review_records": "delivered review files, or a table of their records",
    "product_records": "delivered product files, or a table of their records",
    "model": "the output folder of the training job",
    "output": "the folder to add this run's results to",
    "data_dir": "the folder that holds <table>.parquet for each table",
    "columns": "the columns to read",
    "rows": "how many products to show",
    "count": "how many products to list per category",
    "fit_share": "the share of the examples to fit on",
    "asin": "the id of a product to show",
    "words": "the words to find synonyms for",
    "depth": "the greatest depth of the tree",
    "depths": "the tree depths to compare",
    "seed": "the seed for splitting and training",
    "concurrency": "how many reports run at a time",
    "export_names": "also accept header spellings such as reviewerID and salesRank",
    "components": "the number of principal components",
    "dimensions": "the length of the word vectors",
    "min_count": "how often a word must occur to get a vector",
    "passes": "how often the blocks' word vectors are merged",
    "sweeps": "how often a block is trained on between merges",
    "titles_per_block": "how many titles one task trains on at a time",
}

_SCREEN_WIDTH = 120

_log = logging.getLogger("shelfscope")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    save_to = options.pop("save_to", None)
    if "interval" in options:
        options["pace"] = Pace(options.pop("interval"), options.pop("files_per_batch"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    _log.setLevel(logging.INFO)

    try:
        if "dimensions" in options:
            word2vec_options = {
                name: options.pop(name) for name in vars(DEFAULT_SETTINGS)
            }
            options["settings"] = WordSettings(**word2vec_options)
        result = job(build_session(master), **options)
    except (InputError, FileNotFoundError) as error:
        _log.error("%s", error)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return 0
    if save_to:
        result = save_table(result, save_to, job.__name__)
    result.show(vertical=len(" ".join(result.columns)) > _SCREEN_WIDTH)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfscope",
        description="Analytics for product catalogues and customer reviews.",
        epilog="Batch commands read Parquet or headed CSV. Streams follow a folder.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        _add_command(commands.add_parser, job)

    help_text = "Show or save one of the ready-made queries over a data folder."
    queries = commands.add_parser("query", help=help_text).add_subparsers(
        required=True, metavar="name"
    )
    for query in all_queries().values():
        command = _add_command(queries.add_parser, query)
        command.add_argument(
            "--save-to", help="the folder to add the result to, as a table"
        )
    return parser


def _add_command(add_parser: Callable, job: Callable) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(job)
    name = job.__name__.replace("_", "-")
    command = add_parser(name, help=docstring.partition("\n")[0], description=docstring)
    command.set_defaults(job=job)
    _add_options(command, job)
    return command


def _add_options(command: argparse.ArgumentParser, job: Callable) -> None:
    hints = typing.get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        hint = hints[parameter.name]
        if hint is Pace:
            _add_pace_options(command)
        elif hint is WordSettings:
            for name, default in vars(DEFAULT_SETTINGS).items():
                _add_option(command, name, int, default)
        else:
            _add_option(command, parameter.name, hint, parameter.default)


def _add_option(
    command: argparse.ArgumentParser, name: str, hint: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = _OPTION_HELP[name]
    if hint is bool:
        command.add_argument(flag, action="store_true", help=help_text)
        return
    required = default is inspect.Parameter.empty
    command.add_argument(
        flag,
        type=(typing.get_args(hint) or [hint])[0],
        nargs="+" if typing.get_origin(hint) is Sequence else None,
        required=required,
        default=None if required else default,
        help=help_text + ("" if required else " (default: %(default)s)"),
    )


def _add_pace_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    command.add_argument(
        "--files-per-batch",
        type=int,
        default=Pace().files_per_batch,
        help="the most files in a micro-batch (default: %(default)s)",
    )
