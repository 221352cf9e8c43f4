"""``pyspark.ml`` estimators with this library's defaults, and helpers for training and scoring.

*Units* here are rows with ``id``, ``features`` (a vector) and, for training and evaluation, ``response``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass
from functools import cache, partial
from itertools import product
from typing import Any, ClassVar, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, array_repeat, col, lit, size, sqrt

from faultsieve.functions.metrics import confusion_counts, mcc, predicted
from faultsieve.functions.vectors import (
    failure_probability,
    get_vector_width,
    build_width_metadata,
)
from faultsieve.operators.boosting import (
    BoostedModel,
    Booster,
    predict_failure_probabilities,
    fit_boosters_in_parallel,
)
from faultsieve.operators.dense_boosting import (
    MOST_UNITS,
    fit_on_bins,
    is_plain_boosting,
)
from faultsieve.operators.forests import (
    BinnedSample,
    bin_sample,
    fit_forest_by_tree,
    grow_forest,
    is_supported_forest,
)
from faultsieve.operators.sampling import SEED, Sample
from faultsieve.settings import MAX_CONCURRENT_FITS, MAX_FIT_ROWS
from faultsieve.sources.storage import checkpoint

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_BOOSTED_TREES = Booster.DEFAULTS["trees"]
DEFAULT_MAX_DEPTH = Booster.DEFAULTS["max_depth"]
DEFAULT_FOREST_TREES = 300
SPARK_MAX_TREE_DEPTH = 30

# Each partition sends a histogram per tree node, so smaller partitions cost more than they save. Very wide matrices
# still get smaller partitions, because the learners hold every feature of every row in a partition in memory.
UNITS_PER_TASK = 4000
CELLS_PER_TASK = 2**25

_FEATURE_COLUMNS = ("features", "indexes", "xs")
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def create_gbt_classifier(
    trees: int = DEFAULT_BOOSTED_TREES,
    max_depth: int = DEFAULT_MAX_DEPTH,
    min_leaf: int = 1,
    learning_rate: float = 0.1,
    min_gain: float = 0.0,
    seed: int = SEED,
) -> GBTClassifier:
    """Create a Spark ``GBTClassifier``. It suits dense features; ``Booster`` is much faster on sparse ones.

    Missing values are treated as 0, and ``min_leaf`` is a row count.
    """
    if max_depth > SPARK_MAX_TREE_DEPTH:
        log.warning(
            "Spark grows trees to depth %d at most, not %d",
            SPARK_MAX_TREE_DEPTH,
            max_depth,
        )
    return GBTClassifier(
        labelCol="response",
        maxIter=trees,
        maxDepth=min(max_depth, SPARK_MAX_TREE_DEPTH),
        minInstancesPerNode=min_leaf,
        minInfoGain=min_gain,
        stepSize=learning_rate,
        seed=seed,
    )


def build_booster_grid(**values: Sequence) -> list[Booster]:
    """Return a ``Booster`` for each combination of parameter values. The last parameter varies fastest."""
    return [
        Booster(**dict(zip(values, combination, strict=True)))
        for combination in product(*values.values())
    ]


def with_fit_params(
    learner: Estimator, fit_params: Mapping[str, Any] | None
) -> Estimator:
    """Return a copy of the learner with ``fit_params`` set by name, or the learner itself if there are none."""
    if not fit_params:
        return learner
    return learner.copy(
        {learner.getParam(name): value for name, value in fit_params.items()}
    )


def create_random_forest(
    trees: int = DEFAULT_FOREST_TREES, max_features: str = "0.08", seed: int = SEED
) -> RandomForestClassifier:
    """Create a random forest with Spark's maximum depth. ``max_features`` per split is 'log2', 'sqrt' or a fraction.

    ``fit`` and ``build_fit_functions`` parallelize by tree if the training set has multiple partitions; see ``forests``.
    When Spark trains it instead, executors cache each row's node ids to avoid sending the whole forest to every task.
    """
    return RandomForestClassifier(
        labelCol="response",
        numTrees=trees,
        maxDepth=SPARK_MAX_TREE_DEPTH,
        featureSubsetStrategy=max_features,
        cacheNodeIds=True,
        seed=seed,
    )


def prepare_training_set(units: DataFrame, count: int | None = None) -> DataFrame:
    """Repartition the units evenly, sort them and checkpoint them for training. ``count`` is their row count, if known.

    Learners scan their input several times and bootstrap by row position. The layout depends only on the data, so a
    model is unaffected by input order, other fits or executor loss.
    Inputs larger than ``spark.faultsieve.fitRows`` are downsampled to that size with a seeded, stratified sample.
    An empty input, such as an undersample without failures, gets one passing unit so the model always predicts a pass.
    """
    spark = units.sparkSession
    width = get_vector_width(units)
    sample = Sample(lit(True), count).within_bound(units)
    units = units.filter(sample.holds)
    count = sample.size
    if count == 0:
        log.warning("there are no units to fit on, so the model will pass every unit")
        zero_vector = array_to_vector(array_repeat(lit(0.0), width)).alias(
            "features", metadata=build_width_metadata(width)
        )
        units = spark.range(1).select("id", lit(0).alias("response"), zero_vector)
    num_partitions = max(
        1, math.ceil(count / UNITS_PER_TASK), math.ceil(count * width / CELLS_PER_TASK)
    )
    train_df = units.select(
        "id",
        col("response").alias("response", metadata=_BINARY_LABEL_METADATA),
        "features",
    )
    return checkpoint(
        train_df.repartition(num_partitions, "id").sortWithinPartitions("id")
    )


def fit(learner: Estimator, units: DataFrame, count: int | None = None) -> Model:
    if fits_in_a_task(learner):
        return fit_boosters_in_parallel(units, [learner], [Sample(lit(True), count)])[
            0
        ][0]
    return _fit_learner(
        learner,
        units if isinstance(learner, Booster) else prepare_training_set(units, count),
    )


def build_fit_functions(
    units: DataFrame, learners: Sequence[Estimator], samples: Sequence[Sample]
) -> list[Callable[[], Model]]:
    """Build a function returning the fitted model for each (learner, sample) pair, ordered by learner, then sample.

    Each sample is prepared once. Boosters on size-limited samples are fitted eagerly in a single job. Other learners
    need the cluster and are fitted when their function is called.
    """
    spark, boosters, train_dfs = (
        units.sparkSession,
        list(filter(fits_in_a_task, learners)),
        [],
    )
    boosted_models = iter(
        fit_boosters_in_parallel(units, boosters, samples) if boosters else []
    )
    if not all(isinstance(learner, Booster) for learner in learners):
        train_dfs = run_concurrently(
            spark,
            lambda sample: prepare_training_set(
                units.filter(sample.holds), sample.size
            ),
            samples,
        )

    @cache
    def get_binned_samples(bins: int) -> list[BinnedSample | None]:
        return run_concurrently(
            spark,
            lambda rows: (
                bin_sample(rows, bins) if _has_multiple_partitions(rows) else None
            ),
            train_dfs,
        )

    def build_for_learner(learner: Estimator) -> list[Callable[[], Model]]:
        if fits_in_a_task(learner):
            return [model.copy for model in next(boosted_models)]
        if is_supported_forest(learner):
            return [
                (
                    partial(grow_forest, learner, sample)
                    if sample
                    else partial(_fit_learner, learner, train_df)
                )
                for sample, train_df in zip(
                    get_binned_samples(learner.getMaxBins()), train_dfs, strict=True
                )
            ]
        input_dfs = (
            [units.filter(sample.holds) for sample in samples]
            if isinstance(learner, Booster)
            else train_dfs
        )
        return [partial(_fit_learner, learner, input_df) for input_df in input_dfs]

    return [fit_fn for learner in learners for fit_fn in build_for_learner(learner)]


def _fit_learner(learner: Estimator, rows: DataFrame) -> Model:
    """Fit the learner, parallelizing supported forests by tree if the input has multiple partitions.

    On such input, Spark's forest would shuffle a histogram per node and partition.
    """
    if is_supported_forest(learner) and _has_multiple_partitions(rows):
        return fit_forest_by_tree(learner, rows)
    return learner.copy().fit(rows)


def _has_multiple_partitions(rows: DataFrame) -> bool:
    return rows.rdd.getNumPartitions() > 1


def fits_in_a_task(learner: Estimator) -> bool:
    """Return whether the learner is a booster on a size-limited sample, which is fitted in parallel with others."""
    return isinstance(learner, Booster) and not learner["all_units"]


class CheckpointedEstimator(Estimator):
    """Wraps the final learner of a pipeline so that upstream stages run once rather than on every training pass.

    Spark's GBT is trained on materialized bins if the data needs more than one partition; see ``dense_boosting``.
    """

    def __init__(self, learner: Estimator) -> None:
        super().__init__()
        self.learner = learner

    def _fit(self, dataset: DataFrame) -> Model:
        if (
            is_plain_boosting(self.learner)
            and UNITS_PER_TASK < (count := dataset.count()) < MOST_UNITS
        ):
            return fit_on_bins(self.learner, dataset, count)
        return self.learner.copy().fit(checkpoint(dataset))


def is_single_task_fit(learner: Estimator, units: int) -> bool:
    """Return whether a fit on this many units builds its trees in one task, so saturating a cluster takes many fits."""
    last_stage = learner.getStages()[-1] if isinstance(learner, Pipeline) else learner
    if isinstance(last_stage, CheckpointedEstimator):
        return is_plain_boosting(last_stage.learner) and units < MOST_UNITS
    return fits_in_a_task(learner)


def predict(
    model: Model, units: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Replace the feature columns with ``score`` (the failure probability) and ``prediction``. Supports streaming.

    If given, ``keep`` lists the only other columns to retain, which may include columns added by the model.
    """
    passthrough_cols = keep or [
        name for name in units.columns if name not in _FEATURE_COLUMNS
    ]
    scored_df = model.transform(units).select(
        *passthrough_cols, failure_probability(col("probability")).alias("score")
    )
    return scored_df.withColumn("prediction", predicted(col("score")))


def with_scores(models: Sequence[Model], units: DataFrame) -> DataFrame:
    """Replace the feature columns with ``_scores``, an array of each model's failure probability.

    If all models are boosted models, they are scored in a single step.
    """
    passthrough_cols = [name for name in units.columns if name not in _FEATURE_COLUMNS]
    if all(isinstance(model, BoostedModel) for model in models):
        return units.select(
            *passthrough_cols,
            predict_failure_probabilities(models, units).alias("_scores"),
        )
    # A pipeline may overwrite or drop the feature columns, so restore them for each model.
    backup_cols = {
        name: f"_given_{name}" for name in units.columns if name in _FEATURE_COLUMNS
    }
    scored_df = units.withColumnsRenamed(backup_cols)
    score_cols = [f"_score_{i}" for i in range(len(models))]
    for name, model in zip(score_cols, models, strict=True):
        output_df = model.transform(
            scored_df.withColumns(
                {original: col(backup) for original, backup in backup_cols.items()}
            )
        )
        scored_df = output_df.select(
            *scored_df.columns, failure_probability(col("probability")).alias(name)
        )
    return scored_df.select(*passthrough_cols, array(*score_cols).alias("_scores"))


def predict_ensemble(models: Sequence[Model], units: DataFrame) -> DataFrame:
    """Score the units with every model and take a majority vote, in one pass without a shuffle. Supports streaming.

    ``voters`` counts the models, ``votes_1`` those that predict a failure, and ``prediction`` is 1 if more than half do.
    ``score`` and ``spread`` are the mean and standard deviation of their failure probabilities.
    """
    if not models:
        raise ValueError("a vote needs at least one model")

    def average_over_models(value_fn: Callable[[Column], Column]) -> Column:
        return aggregate(
            "_scores", lit(0.0), lambda acc, score: acc + value_fn(score)
        ) / len(models)

    failure_votes = size(F.filter("_scores", lambda score: predicted(score) == 1))
    scored_df = with_scores(models, units).withColumn(
        "score", average_over_models(lambda score: score)
    )
    return scored_df.select(
        *[name for name in units.columns if name not in _FEATURE_COLUMNS],
        lit(len(models)).alias("voters"),
        failure_votes.alias("votes_1"),
        "score",
        sqrt(average_over_models(lambda score: (score - col("score")) ** 2)).alias(
            "spread"
        ),
        (2 * failure_votes > len(models)).cast("int").alias("prediction"),
    )


@dataclass(frozen=True)
class Score:
    SCHEMA: ClassVar[str] = "tp bigint, fp bigint, tn bigint, fn bigint, mcc double"

    tp: int
    fp: int
    tn: int
    fn: int
    mcc: float

    @classmethod
    def of(cls, predictions_df: DataFrame) -> Score:
        """Compute the confusion matrix and MCC of ``prediction`` against ``response``."""
        counts_df = predictions_df.agg(
            *confusion_counts(col("response"), col("prediction"))
        )
        return cls(*counts_df.withColumn("mcc", mcc()).first())

    @property
    def units(self) -> int:
        return self.tp + self.fp + self.tn + self.fn


def get_max_concurrent_fits(spark: SparkSession, units: int) -> int:
    """Return how many fits of this size may run concurrently, capping their total rows at twice the per-fit limit."""
    max_fit_rows = MAX_FIT_ROWS.get(spark)
    return min(
        MAX_CONCURRENT_FITS.get(spark),
        2 * max_fit_rows // max(1, min(units, max_fit_rows)),
    )


def run_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    units_per_fit: int = 0,
) -> list[Result]:
    """Call ``work`` on each item, submitting their Spark jobs concurrently. Results are returned in input order.

    The threads inherit the caller's job group and tags, and the first failure cancels any calls that have not started.
    """
    with ThreadPoolExecutor(get_max_concurrent_fits(spark, units_per_fit)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
    return [future.result() for future in futures]
