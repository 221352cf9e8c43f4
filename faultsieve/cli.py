"""Command-line interface: ``python -m faultsieve COMMAND --data FOLDER``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from faultsieve.functions.metrics import SCORERS
from faultsieve.operators import learners
from faultsieve.operators.sampling import SEED, TRAINING_RATIO
from faultsieve.plans import ensemble, features, saved_models, search, training, voting
from faultsieve.session import open_session


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("faultsieve").setLevel(logging.INFO)
    options.run(open_session(options.command), options)


def _features(spark: SparkSession, options: argparse.Namespace) -> None:
    feature_set = features.load_training_features(spark, options.data, options.cache)
    print(
        f"{feature_set.labels.count()} units, {feature_set.width} features: {feature_set.widths}"
    )


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    grid = learners.build_booster_grid(
        max_depth=options.max_depth,
        min_leaf=options.min_leaf,
        trees=options.trees,
        seed=[options.seed],
    )
    settings = {
        "seed": options.seed,
        "ratios": options.ratios,
        "fit_params": dict(options.set),
    }
    settings |= {
        "cache_dir": options.cache,
        "grid": grid,
        "scorer": SCORERS[options.scorer],
    }
    if options.output:
        training.train_and_submit(spark, options.data, options.output, **settings)
    else:
        training.train_and_validate(spark, options.data, **settings)


def _run_fit_model(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = {"seed": options.seed} | dict(options.set)
    if grid := {
        name: values if isinstance(values, list) else [values]
        for name, values in options.search
    }:
        settings["scorer"] = SCORERS[options.scorer]
        search.pipeline_settings_search(
            spark, options.data, options.model, grid, **settings
        ).show(50, truncate=False)
    else:
        saved_models.train_and_save(spark, options.data, options.model, **settings)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    saved_models.submit_with_saved_model(
        spark, options.data, options.model, options.output
    )


def _run_bagging(spark: SparkSession, options: argparse.Namespace) -> None:
    job = (
        ensemble.bag_and_vote
        if options.command == "bag-and-vote"
        else ensemble.train_members
    )
    settings = {
        name: getattr(options, name)
        for name in ("members", "seed", "trees", "max_depth")
    }
    job(spark, options.data, options.output, cache_dir=options.cache, **settings)


def _run_ensemble_scoring(spark: SparkSession, options: argparse.Namespace) -> None:
    ensemble.vote_with_saved_members(
        spark, options.data, options.ensemble, options.output
    )


def _run_majority_vote(spark: SparkSession, options: argparse.Namespace) -> None:
    voting.majority_vote_submission(spark, options.data, options.folder, options.output)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    path_kwargs = {
        name: path
        for name in ("output", "work_dir")
        if (path := getattr(options, name))
    }
    result_df = options.job(spark, options.data, **path_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(50, truncate=60)


def _resolve_job(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.rpartition(".")
    try:
        return getattr(import_module(f"faultsieve.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no job {name}") from error


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON (such as a number or list) and falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="faultsieve", description="Find failing units in factory measurements."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        command_parser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    build = add_command("features", _features, "build the feature cache")
    train = add_command(
        "train",
        _run_train,
        "choose a boosted model and, with --output, write its submission",
    )
    fit = add_command(
        "fit-model",
        _run_fit_model,
        "fit the encoders and boosted trees, and save them as one model",
    )
    score = add_command(
        "score",
        _score,
        "write the submission of a saved model; needs only the test tables",
    )
    bag = add_command("bag", _run_bagging, "write one submission per ensemble member")
    bag_and_vote = add_command(
        "bag-and-vote", _run_bagging, "train an ensemble and write its majority vote"
    )
    score_bag = add_command(
        "score-bag",
        _run_ensemble_scoring,
        "write the vote of a trained ensemble; needs only the test tables",
    )
    vote = add_command(
        "vote", _run_majority_vote, "write the majority vote of a folder of submissions"
    )
    run = add_command("run", _run_job, "run any job and show or store its result")

    for subparser in (build, train, bag, bag_and_vote):
        subparser.add_argument(
            "--cache", help="the feature cache (default: under spark.checkpoint.dir)"
        )

    for subparser in (train, fit, bag, bag_and_vote):
        subparser.add_argument("-s", "--seed", type=int, default=SEED)

    for subparser in (train, fit):
        help_text = "further settings, such as learning_rate=0.3 validation_share=0.2 'weight=if(response = 1, 4, 1)'"
        subparser.add_argument(
            "--set",
            type=_parse_setting,
            nargs="+",
            default=[],
            metavar="NAME=VALUE",
            help=help_text,
        )
        subparser.add_argument(
            "--scorer",
            choices=SCORERS,
            default="mcc",
            help="what decides which candidate is best",
        )

    help_text = "settings to cross-validate first, such as closeness=[1,10]; the best combination is saved"
    fit.add_argument(
        "--search",
        type=_parse_setting,
        nargs="+",
        default=[],
        metavar="NAME=LIST",
        help=help_text,
    )
    for subparser in (fit, score):
        subparser.add_argument(
            "--model",
            required=True,
            help="the folder of saved models, of which the newest scores",
        )
    score_bag.add_argument(
        "--ensemble", required=True, help="the folder that bag or bag-and-vote wrote"
    )
    for subparser in (score, score_bag):
        subparser.add_argument(
            "-o", "--output", required=True, help="a new folder for the submission"
        )

    search_group = train.add_argument_group(
        "search",
        "every combination of these is cross-validated, and the best is fitted",
    )
    search_group.add_argument(
        "--ratios",
        type=float,
        nargs="+",
        default=[TRAINING_RATIO],
        help="failed per passed unit",
    )
    search_group.add_argument(
        "--trees", type=int, nargs="+", default=[learners.DEFAULT_BOOSTED_TREES]
    )
    search_group.add_argument(
        "--max-depth", type=int, nargs="+", default=[learners.DEFAULT_MAX_DEPTH]
    )
    search_group.add_argument(
        "--min-leaf",
        type=float,
        nargs="+",
        default=[1],
        help="the least Hessian of a leaf",
    )
    train.add_argument("-o", "--output", help="a new folder for the submission")
    for subparser in (bag, bag_and_vote):
        subparser.add_argument("--trees", type=int, default=ensemble.MEMBER_TREES)
        subparser.add_argument("--max-depth", type=int, default=ensemble.MEMBER_DEPTH)
        subparser.add_argument("--members", type=int, default=ensemble.MEMBERS)
        subparser.add_argument(
            "-o",
            "--output",
            required=True,
            help="the ensemble's folder; give it again to resume",
        )

    vote.add_argument(
        "-f",
        "--folder",
        help="the folder of submissions (default: the table submission_files)",
    )
    vote.add_argument(
        "-o", "--output", required=True, help="a new folder for the voted submission"
    )

    run.add_argument(
        "job",
        type=_resolve_job,
        help="module and function, such as plans.exploration.sparsity_report",
    )
    run.add_argument("--result", help="a new folder for the whole result, as Parquet")
    run.add_argument("--output", help="for jobs that store tables: where to")
    run.add_argument(
        "--work-dir",
        help="for streams: their state and tables; give it again to resume",
    )
    return parser
