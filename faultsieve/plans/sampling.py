"""Jobs that assign labelled units to holdout sets, undersamples and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode, try_divide, when

from faultsieve.functions.arrays import count_non_null
from faultsieve.layout import SensorLayout
from faultsieve.operators import sampling
from faultsieve.operators.sampling import (
    FOLDS,
    HOLDOUT_SHARE,
    SEED,
    TRAINING_RATIO,
    ClassCounts,
)
from faultsieve.operators.validation import CANDIDATE_RATIOS
from faultsieve.sources.storage import resolve_output_dir, create_local_dataframe
from faultsieve.sources.tables import read_labels, read_table


def holdout_split(
    spark: SparkSession, data_dir: str, share: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Randomly assign each unit to the 'train' or 'holdout' split, with exact split sizes."""
    labels_df = read_labels(spark, data_dir)
    holdout = sampling.split_holdout(labels_df, share, seed)
    split_name = when(holdout.held_out, "holdout").otherwise("train")
    return labels_df.withColumns(
        {"side": split_name, "holdout_units": lit(holdout.size).cast("bigint")}
    )


def undersample_majority(
    spark: SparkSession, data_dir: str, ratio: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Flag as ``kept`` all failed units and a random sample of passed units sized by the failed-to-passed ``ratio``."""
    labels_df = read_labels(spark, data_dir)
    sample = sampling.undersample(labels_df, ratio, [seed])
    return labels_df.withColumns(
        {"kept": sample.kept(), "class_kept": sample.kept_counts.of_own_class()}
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Assign units to stratified folds in ascending id order."""
    return sampling.assign_stratified_folds(read_labels(spark, data_dir), folds)


def shuffled_stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign units to stratified folds. Ids are chronological, so this spreads failure bursts across all folds."""
    return sampling.assign_stratified_folds(
        read_labels(spark, data_dir), folds, shuffle_seed=seed
    )


def rate_restored_folds(
    spark: SparkSession,
    data_dir: str,
    ratio: float = TRAINING_RATIO,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return each unit's usage per fold: 'train', 'test', 'added' (to restore the failure rate) or 'unused'."""
    labels_df = read_labels(spark, data_dir)
    usages = array(
        *[
            fold.usage()
            for fold in sampling.build_rate_restored_folds(
                labels_df, ratio, folds, seed
            )
        ]
    )
    return labels_df.select("*", posexplode(usages).alias("fold", "usage")).select(
        "fold", "id", "response", "usage"
    )


def fold_size_plan(
    spark: SparkSession,
    data_dir: str,
    ratios: Sequence[float] = CANDIDATE_RATIOS,
    folds: int = FOLDS,
) -> DataFrame:
    """Compute fold sizes for each sampling ratio, to estimate the cost of a search before running it."""
    class_counts = ClassCounts.of(read_labels(spark, data_dir))
    keys, key_type = sampling.passed_per_failed(ratios)
    rows = [
        (key, fold, size.train_units, size.test_failed, size.test_passed, size.added)
        for key, ratio in zip(keys, ratios, strict=True)
        for fold, size in enumerate(
            sampling.compute_fold_sizes(class_counts, ratio, folds)
        )
    ]
    size_fields = (
        "train_units bigint, test_failed bigint, test_passed bigint, added bigint"
    )
    schema = f"passed_per_failed {key_type}, fold int, {size_fields}"
    test_size = col("test_failed") + col("test_passed") + col("added")
    return create_local_dataframe(spark, rows, schema).withColumn(
        "test_rate", try_divide("test_failed", test_size)
    )


def refit_set(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write the final model's training set, and return the reason each unit is included or excluded."""
    numeric_df = read_table(spark, data_dir, "train_numeric")
    split = sampling.build_training_split(
        numeric_df.select("id", "response"), seeds=[seed]
    )
    numeric_df.filter(split.refit()).write.parquet(
        resolve_output_dir(spark, output, "refit-set")
    )
    holdout_origin = when(sampling.failed(), "holdout_failed").otherwise(
        "holdout_passed"
    )
    return numeric_df.select(
        "id",
        "response",
        count_non_null(SensorLayout.of(numeric_df).columns).alias("stored"),
        when(split.held_out, holdout_origin).otherwise(split.usage()).alias("origin"),
        split.refit().alias("in_refit"),
    )


def bagging_samples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    members: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Write the ensemble members' seeds, and list for each unit the members whose undersample includes it."""
    seeds = sampling.generate_member_seeds(members, seed)
    seeds_df = create_local_dataframe(spark, enumerate(seeds), "member int, seed int")
    seeds_df.write.parquet(resolve_output_dir(spark, output, "members"))
    labels_df = read_labels(spark, data_dir)
    samples = sampling.undersample(labels_df, seeds=seeds)
    sample_size = lit(samples.kept_counts.units).cast("bigint")
    return labels_df.withColumns(
        {"members": samples.holding_unit(), "sample_size": sample_size}
    )
