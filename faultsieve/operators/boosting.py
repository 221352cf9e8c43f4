"""Second-order gradient-boosted trees as a ``pyspark.ml`` estimator, with task-parallel and data-parallel training.

Unlike Spark's built-in trees, these weight leaves by their Hessians, learn a default direction for missing values, keep
rows sparse, and have no depth cap. For searches and ensembles over many size-capped samples,
``fit_boosters_in_parallel`` runs each fit as one task of a single job. ``fit_distributed`` trains one model on a table
of any size by aggregating histograms over its blocks. Both produce the same trees. Sampling, cut points and scoring are
always distributed.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    format_string,
    inline,
    lit,
    raise_error,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultsieve.functions.arrays import nested_literal
from faultsieve.functions.vectors import get_feature_arrays
from faultsieve.operators.linear import validate_matrix_size
from faultsieve.operators.ordering import with_running_totals
from faultsieve.operators.partials import (
    BLOCK_SCHEMA,
    combine_partials,
    serialize_block,
    summed,
)
from faultsieve.operators.sampling import (
    SEED,
    Sample,
    draw_validation_split,
    draw_validation_splits,
    cap_samples,
)
from faultsieve.operators.stages import FittedStage, Stage, make_param
from faultsieve.operators.trees import (
    TrainingBlock,
    BinEdges,
    Forest,
    TreeBuilder,
    SparseRows,
    Tree,
    iter_column_batches,
    compute_log_losses,
    sigmoid,
)
from faultsieve.sources.storage import checkpoint, make_unique_path, write_and_reload

# ``g`` and ``h`` are the gradient and Hessian sums of a node's units. The root node stores the tree's validation loss.
NODE_SCHEMA = (
    "fit int, tree int, place int, node bigint, units bigint, g double, h double, feature_no int, threshold double, "
    "missing_left boolean, gain double, left_place int, leaf_value double, validation_loss double"
)
# Maximum number of nodes in a model that is broadcast for scoring (about 280 MB).
MAX_BROADCAST_NODES = 2**23

# Distributed training: the number of trees between margin checkpoints, and of histogram bins aggregated per pass.
_TREES_PER_TABLE = 25
_BINS_PER_PASS = 2**19
# Blocks hold as many rows as 16-bit indexes allow, or fewer if rows are long. The per-task value count is approximate.
_BLOCK_ROWS = 2**16 - 1
_BLOCK_VALUES = 2**21
_VALUES_PER_TASK = 2**26


class _BoosterParams(Stage):
    trees = make_param("trees", "the most trees", TypeConverters.toInt)
    max_depth = make_param(
        "max_depth", "the most splits on the way to a leaf", TypeConverters.toInt
    )
    min_leaf = make_param(
        "min_leaf", "the least sum of Hessians in a leaf", TypeConverters.toFloat
    )
    learning_rate = make_param(
        "learning_rate",
        "the share of its Newton step that a leaf takes",
        TypeConverters.toFloat,
    )
    bins = make_param(
        "bins", "the most thresholds tried per feature", TypeConverters.toInt
    )
    weight = make_param(
        "weight",
        "a unit's weight, from 0: a column or an SQL expression",
        TypeConverters.toString,
    )
    validation_share = make_param(
        "validation_share",
        "the share of each class that is set aside to choose the tree count",
        TypeConverters.toFloat,
    )
    patience = make_param(
        "patience",
        "stop after so many trees without a new least loss there",
        TypeConverters.toInt,
    )
    all_units = make_param(
        "all_units",
        "fit across the cluster, with no bound on the units",
        TypeConverters.toBoolean,
    )
    seed = make_param(
        "seed", "draws samples of units; the trees are not random", TypeConverters.toInt
    )

    DEFAULTS = {
        "trees": 100,
        "max_depth": 5,
        "min_leaf": 1.0,
        "learning_rate": 0.1,
        "bins": 64,
        "weight": "1",
        "validation_share": 0.0,
        "patience": 10,
        "all_units": False,
        "seed": SEED,
    }


class Booster(_BoosterParams, Estimator):
    """Estimator that predicts ``response`` from a ``features`` vector or from sparse ``indexes`` and ``xs`` arrays.

    Entries absent from a sparse row are treated as missing, not as 0. Boosting starts from probability 0.5, so a model
    trained on no data predicts no failures. ``fit`` reads at most ``spark.faultsieve.fitRows`` units unless
    ``all_units`` is set.
    """

    def getMaxDepth(self) -> int:
        """Return ``max_depth``, matching the API of Spark's tree estimators."""
        return self["max_depth"]

    def _fit(self, dataset: DataFrame) -> BoostedModel:
        if self["all_units"]:
            return fit_distributed(checkpoint(dataset), self)
        ((model,),) = fit_boosters_in_parallel(dataset, [self], [Sample(lit(True))])
        return model


class BoostedModel(_BoosterParams, FittedStage):
    """Fitted model with one table row per node. Adds a two-class ``probability`` vector from its first ``trees``."""

    def __init__(self, table: DataFrame | None = None, **settings: Any) -> None:
        super().__init__(table, **settings)
        # Initialized lazily and shared with truncated copies of this model.
        self._forest: list[Broadcast] = []

    def first_trees(self, trees: int) -> BoostedModel:
        """Return a copy truncated to the first ``trees`` trees, so smaller tree counts need no refit."""
        return self.copy({self.trees: trees})

    def validation_losses(self) -> list[float]:
        """Return the weighted mean log loss on the validation set after each boosting round."""
        roots_df = self.table.where("validation_loss is not null").select(
            "tree", "validation_loss"
        )
        return (
            [loss for _, loss in sorted(roots_df.collect())]
            if self["validation_share"]
            else []
        )

    def feature_gains(self) -> DataFrame:
        """Return the total ``gain`` for each ``feature_no`` used in a split."""
        return (
            self.nodes()
            .where("gain is not null")
            .groupBy("feature_no")
            .agg(F.sum("gain").alias("gain"))
        )

    def nodes(self) -> DataFrame:
        """Return the nodes of the first ``trees`` trees, which are the ones used for scoring."""
        return self.table.where(col("tree") < self["trees"])

    def shared_forest(self) -> Broadcast:
        """Return a broadcast variable holding the full, untruncated forest."""
        if not self._forest:
            self._forest.append(
                self.table.sparkSession.sparkContext.broadcast(
                    Forest(collect_nodes(self.table))
                )
            )
        return self._forest[0]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score = predict_failure_probabilities([self], dataset)[0]
        return dataset.withColumn(
            "probability", array_to_vector(array(1 - score, score))
        )


def predict_failure_probabilities(
    models: Sequence[BoostedModel], units: DataFrame
) -> Column:
    """Return an array column with each model's failure probability. Supports streaming DataFrames.

    The input is read and converted to columnar form once, and models truncated from the same fit share one traversal.
    """
    ids_by_forest: dict[Broadcast, list[int]] = {}
    for model_id, model in enumerate(models):
        ids_by_forest.setdefault(model.shared_forest(), []).append(model_id)
    groups = [
        (forest, model_ids, [models[model_id]["trees"] for model_id in model_ids])
        for forest, model_ids in ids_by_forest.items()
    ]
    num_models = len(models)

    def iter_margins(rows: SparseRows) -> Iterator[np.ndarray]:
        for columns in iter_column_batches(
            rows, [forest.value for forest, _, _ in groups]
        ):
            margins = np.empty((columns.count, num_models))
            for forest, model_ids, tree_counts in groups:
                margins[:, model_ids] = forest.value.staged_margins(
                    columns, tree_counts
                ).T
            yield margins

    @arrow_udf("array<double>")
    def predict_proba(indexes: pa.Array, xs: pa.Array) -> pa.Array:
        margins = np.concatenate(list(iter_margins(SparseRows.of(indexes, xs))))
        return pa.ListArray.from_arrays(
            np.arange(len(margins) + 1, dtype=np.int32) * num_models,
            sigmoid(margins.ravel()),
        )

    return predict_proba(*get_feature_arrays(units))


def collect_nodes(nodes_df: DataFrame) -> pa.Table:
    """Collect a model's nodes to the driver, raising ``ValueError`` if there are too many to broadcast."""
    nodes = nodes_df.limit(MAX_BROADCAST_NODES + 1).toArrow()
    if len(nodes) > MAX_BROADCAST_NODES:
        raise ValueError(
            f"a model of more than {MAX_BROADCAST_NODES} nodes is too large to hold in every task"
        )
    return nodes


def find_best_round(losses: Sequence[float]) -> int:
    """Return the 1-based index of the first minimum loss, or 0 if ``losses`` is empty."""
    return int(np.argmin(losses)) + 1 if losses else 0


def cut_points(rows: DataFrame) -> DataFrame:
    """Select at most ``bins`` stored values as split ``threshold`` candidates per ``sample`` and ``feature_no``.

    Half are exact quantiles of the values. The rest are quantiles of the distinct values, so rare codes and the tails
    of a sensor's distribution get their own bins. The minimum value is always included.
    """
    exploded_df = rows.select("sample", "bins", inline(arrays_zip("indexes", "xs")))
    counts_df = exploded_df.groupBy("sample", "bins", "indexes", "xs").agg(
        count("*").alias("cells"), lit(1).alias("values")
    )
    totals_df = with_running_totals(
        counts_df, ["cells", "values"], order_by=["xs"], within=["sample", "indexes"]
    )
    buckets = [
        expr(f"({name}_so_far - {name}) * ((bins + 1) div 2) div {name}_total")
        for name in ("cells", "values")
    ]
    cuts_df = totals_df.groupBy("sample", "indexes", *buckets).agg(
        F.min("xs").alias("threshold")
    )
    return cuts_df.select("sample", col("indexes").alias("feature_no"), "threshold")


def fit_boosters_in_parallel(
    units: DataFrame, boosters: Sequence[Booster], samples: Sequence[Sample]
) -> list[list[BoostedModel]]:
    """Fit every booster on every sample, one Spark task per fit, and return models indexed by booster, then sample.

    A task holds at most ``spark.faultsieve.fitRows`` units. Boosters with the same binning and validation settings
    share cut points and a validation split, both derived only from the sample. A task failure reruns only that fit.
    """
    capped_samples = cap_samples(units, samples)
    # Tasks launch in fit order, so schedule the most expensive fits first to avoid stragglers.
    pairs = list(product(range(len(boosters)), range(len(samples))))
    costs = {
        (booster_id, sample_id): _cost(
            boosters[booster_id].settings, capped_samples[sample_id].size
        )
        for booster_id, sample_id in pairs
    }
    pairs.sort(key=costs.get, reverse=True)
    fits = [
        (boosters[booster_id].settings, sample_id) for booster_id, sample_id in pairs
    ]
    configs = [
        _PreprocessingConfig(
            sample_id, settings["validation_share"], settings["seed"], settings["bins"]
        )
        for settings, sample_id in fits
    ]
    unique_configs = list(dict.fromkeys(configs))
    fits_by_config = [
        [fit for fit, config in enumerate(configs) if config == unique_config]
        for unique_config in unique_configs
    ]
    split_specs = [
        (capped_samples[config.sample].holds, config.validation_share, config.seed)
        for config in unique_configs
    ]
    validation_flags = draw_validation_splits(units, split_specs)

    def build_membership(config_id: int, config: _PreprocessingConfig) -> Column:
        in_sample = capped_samples[config.sample].holds
        is_validation = validation_flags[config_id].alias("validates")
        return when(
            in_sample,
            struct(
                lit(config_id).alias("sample"),
                lit(config.bins).alias("bins"),
                is_validation,
            ),
        )

    def partition_by_fit(rows: DataFrame) -> DataFrame:
        fit = explode(
            nested_literal(fits_by_config, "array<array<int>>")[col("sample")]
        )
        return rows.withColumn("fit", fit).repartitionById(len(fits), "fit")

    weight_exprs = list(dict.fromkeys(settings["weight"] for settings, _ in fits))
    memberships = array_compact(
        array(
            *[
                build_membership(config_id, config)
                for config_id, config in enumerate(unique_configs)
            ]
        )
    )
    rows_df = _select_training_rows(units, weight_exprs, inline(memberships))
    cuts_df = cut_points(rows_df.where("not validates"))
    schema = to_arrow_schema(StructType.fromDDL(NODE_SCHEMA))

    def fit_group(key: tuple, group_rows: pa.Table, group_cuts: pa.Table) -> pa.Table:
        settings, _ = fits[fit := key[0].as_py()]
        group_rows = group_rows.rename_columns(
            {f"weight_{weight_exprs.index(settings['weight'])}": "weight"}
        )
        trees = _boost_in_task(
            settings,
            group_rows,
            BinEdges(group_cuts),
            partial(_build_node_table, schema, fit),
        )
        return pa.concat_tables([schema.empty_table(), *trees])

    trained_df = (
        partition_by_fit(rows_df)
        .groupBy("fit")
        .cogroup(partition_by_fit(cuts_df).groupBy("fit"))
        .applyInArrow(fit_group, NODE_SCHEMA)
    )
    nodes_df = write_and_reload(
        trained_df, make_unique_path(units.sparkSession, "trees")
    )
    models = (
        BoostedModel(nodes_df.where(col("fit") == fit), **settings)
        for fit, (settings, _) in enumerate(fits)
    )
    models_by_pair = dict(zip(pairs, map(_truncate_to_best_round, models), strict=True))
    return [
        [models_by_pair[booster_id, sample_id] for sample_id in range(len(samples))]
        for booster_id in range(len(boosters))
    ]


def fit_distributed(units: DataFrame, booster: Booster) -> BoostedModel:
    """Fit one model on the full dataset. The data stays on the executors and is scanned once per tree level.

    Only cut points and histograms, whose size depends on the number of features and bins, are collected to the driver.
    The validation set is scanned only when training could stop, evaluating all trees added since the previous scan.
    """
    spark = units.sparkSession
    settings = booster.settings
    is_validation = draw_validation_split(
        units, settings["validation_share"], settings["seed"]
    ).alias("validates")
    labelled_df = _select_training_rows(
        units, [settings["weight"]], is_validation
    ).withColumnRenamed("weight_0", "weight")
    train_df = labelled_df.where("not validates")
    validation_df = checkpoint(labelled_df.where("validates"))
    cuts_df = checkpoint(
        cut_points(
            train_df.withColumns({"sample": lit(0), "bins": lit(settings["bins"])})
        )
    )
    validate_matrix_size(num_bins := cuts_df.count(), 8)
    totals = (
        df.agg(F.sum("weight"), F.sum(size("xs") + 8)).fillna(0).first()
        for df in (train_df, validation_df)
    )
    (train_weight, num_values), (validation_weight, _) = totals
    builder = _create_tree_builder(settings, BinEdges(cuts_df.toArrow()), train_weight)
    builder_bc = spark.sparkContext.broadcast(builder)
    blocks = _cache_blocks(
        checkpoint(
            train_df.mapInArrow(partial(_to_binned_blocks, builder_bc), BLOCK_SCHEMA)
        ),
        num_values,
    )
    schema = to_arrow_schema(StructType.fromDDL(NODE_SCHEMA))
    tree_records = []
    losses = []
    pending_trees: list[Tree] = []

    def aggregate_histograms(
        tree: Tree, numbers: Sequence[int]
    ) -> Iterator[np.ndarray]:
        for start in range(
            0, len(numbers), nodes_per_pass := max(1, _BINS_PER_PASS // (num_bins + 1))
        ):
            node_ids = numbers[start : start + nodes_per_pass]
            block_histograms = blocks.map(
                partial(
                    _compute_block_histograms, builder_bc, pending_trees, tree, node_ids
                )
            )
            yield from summed(
                block_histograms, np.zeros((len(node_ids), 3, 1), np.int64)
            )

    def get_nodes(numbers: Sequence[int]) -> pa.Table:
        return pa.concat_tables(
            [
                schema.empty_table(),
                *(
                    _build_node_table(schema, 0, tree_id, tree_records[tree_id])
                    for tree_id in numbers
                ),
            ]
        )

    def record_validation_losses(new_tree_ids: range) -> None:
        forests = [
            Forest(get_nodes(range(new_tree_ids.start))),
            *(Forest(get_nodes([tree_id])) for tree_id in new_tree_ids),
        ]
        forests_bc = spark.sparkContext.broadcast(forests)
        for tree_id, loss in zip(
            new_tree_ids,
            combine_partials(
                validation_df, partial(_compute_staged_losses, forests_bc)
            ),
            strict=True,
        ):
            losses.append(loss / validation_weight)
            tree_records[tree_id][0]["validation_loss"] = losses[-1]
        forests_bc.unpersist()

    try:
        while len(tree_records) < settings["trees"] and not _should_stop_early(
            losses, settings
        ):
            if len(pending_trees) == _TREES_PER_TABLE:
                blocks, pending_trees = (
                    _checkpoint_margins(blocks, builder_bc, pending_trees),
                    [],
                )
            pending_trees.append(builder.grow(aggregate_histograms))
            tree_records.append(list(builder.records(pending_trees[-1])))
            if validation_weight and len(tree_records) >= min(
                find_best_round(losses) + settings["patience"], settings["trees"]
            ):
                record_validation_losses(range(len(losses), len(tree_records)))
    finally:
        blocks.unpersist()
        builder_bc.unpersist()
    return _truncate_to_best_round(
        BoostedModel(
            spark.createDataFrame(get_nodes(range(len(tree_records)))), **settings
        )
    )


@dataclass(frozen=True)
class _PreprocessingConfig:
    """The settings that determine a fit's input rows and cut points."""

    sample: int
    validation_share: float
    seed: int
    bins: int


def _cost(settings: dict, units: int) -> int:
    """Estimate the relative cost of a fit, assuming all trees are grown to full depth."""
    return settings["trees"] * settings["max_depth"] * units


def _select_training_rows(
    units: DataFrame, weights: Sequence[str], *extra_cols: Column
) -> DataFrame:
    def validate_weight(weight: Column) -> Column:
        error_message = format_string("the weight of unit %s is %s", "id", weight)
        return when((weight >= 0) & (weight < math.inf), weight).otherwise(
            raise_error(error_message)
        )

    indexes, xs = get_feature_arrays(units)
    weight_cols = [
        validate_weight(expr(weight).cast("double")).alias(f"weight_{i}")
        for i, weight in enumerate(weights)
    ]
    return units.select(
        "response", indexes.alias("indexes"), xs.alias("xs"), *weight_cols, *extra_cols
    )


def _to_training_arrays(units: pa.Table) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    rows = SparseRows.of(
        units["indexes"].combine_chunks(), units["xs"].combine_chunks()
    )
    return rows, units["response"].to_numpy(), units["weight"].to_numpy()


def _create_tree_builder(
    settings: dict, bin_edges: BinEdges, total_weight: float
) -> TreeBuilder:
    return TreeBuilder(
        bin_edges,
        total_weight,
        settings["max_depth"],
        settings["min_leaf"],
        settings["learning_rate"],
    )


def _build_node_table(
    schema: pa.Schema, fit: int, tree: int, records: Iterator[dict]
) -> pa.Table:
    return pa.Table.from_pylist(
        [record | {"fit": fit, "tree": tree} for record in records], schema
    )


def _boost_in_task(
    settings: dict, units: pa.Table, bin_edges: BinEdges, to_node_table: partial
) -> Iterator[pa.Table]:
    is_validation = units["validates"]
    rows, labels, weights = _to_training_arrays(
        units.filter(pc.invert(is_validation))
        if pc.any(is_validation).as_py()
        else units
    )
    block = TrainingBlock(bin_edges, rows, labels, weights)
    builder = _create_tree_builder(settings, bin_edges, math.fsum(weights))
    rows, labels, weights = _to_training_arrays(units.filter(is_validation))
    # Release the unbinned rows' memory, which Arrow would otherwise hold for the lifetime of the worker.
    pa.default_memory_pool().release_unused()
    validation_batches = list(iter_column_batches(rows, []))
    margins = np.zeros(len(labels))
    losses = []
    for tree_id in range(settings["trees"]):
        tree = builder.grow(partial(block.histograms, builder))
        block.add(builder, tree)
        records = list(builder.records(tree))
        if weights.any():
            latest_tree = Forest(to_node_table(tree_id, records))
            margins += np.concatenate(
                [
                    latest_tree.staged_margins(columns, [None])[0]
                    for columns in validation_batches
                ]
            )
            losses.append(
                math.fsum(weights * compute_log_losses(margins, labels))
                / math.fsum(weights)
            )
            records[0]["validation_loss"] = losses[-1]
        yield to_node_table(tree_id, records)
        if _should_stop_early(losses, settings):
            return


def _should_stop_early(losses: Sequence[float], settings: dict) -> bool:
    return (
        bool(losses) and len(losses) - find_best_round(losses) >= settings["patience"]
    )


def _compute_staged_losses(
    forests: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield each batch's weighted log loss after cumulatively adding each subsequent forest to the first."""
    for batch in batches:
        rows, labels, weights = _to_training_arrays(pa.table(batch))
        margins = np.cumsum([forest.margins(rows) for forest in forests.value], axis=0)
        yield compute_log_losses(margins[1:], labels) @ weights


def _truncate_to_best_round(model: BoostedModel) -> BoostedModel:
    losses = model.validation_losses()
    return model.first_trees(find_best_round(losses)) if losses else model


def _to_binned_blocks(
    grower: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_group in _coalesce_batches(batches):
        rows, labels, weights = _to_training_arrays(pa.Table.from_batches(batch_group))
        yield serialize_block(
            TrainingBlock(
                grower.value.cuts, rows, labels.astype(np.int8), weights, by_row=False
            )
        )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    buffer, num_rows, num_values = [], 0, 0
    for batch in batches:
        if buffer and (
            num_rows + len(batch) > _BLOCK_ROWS or num_values >= _BLOCK_VALUES
        ):
            yield buffer
            buffer, num_rows, num_values = [], 0, 0
        buffer = [*buffer, batch]
        num_rows = num_rows + len(batch)
        num_values = num_values + len(batch["xs"].flatten())
    if buffer:
        yield buffer


def _cache_blocks(stored: DataFrame, values: int) -> RDD:
    """Cache the stored blocks as an RDD, coalesced to the smallest multiple of the core count that holds them.

    Training makes hundreds of passes, and a cached RDD delivers blocks to Python without query planning or conversion.
    """
    num_cores = stored.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * max(
        1, math.ceil(values / (num_cores * _VALUES_PER_TASK))
    )
    return (
        stored.coalesce(num_partitions)
        .rdd.map(lambda row: pickle.loads(row.block))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def _checkpoint_margins(blocks: RDD, grower: Broadcast, trees: Sequence[Tree]) -> RDD:
    """Add the trees to each block's margins, cache and checkpoint the result, and unpersist the old blocks."""
    updated_blocks = blocks.map(partial(_update_margins, grower, trees)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    updated_blocks.checkpoint()
    updated_blocks.count()
    blocks.unpersist()
    return updated_blocks


def _update_margins(
    grower: Broadcast, trees: Sequence[Tree], block: TrainingBlock
) -> TrainingBlock:
    for tree in trees:
        block.add(grower.value, tree)
    return block


def _compute_block_histograms(
    grower: Broadcast,
    earlier: Sequence[Tree],
    tree: Tree,
    numbers: Sequence[int],
    block: TrainingBlock,
) -> np.ndarray:
    return np.stack(
        list(
            _update_margins(grower, earlier, block).histograms(
                grower.value, tree, numbers
            )
        )
    )
