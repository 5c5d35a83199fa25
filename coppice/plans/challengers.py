"""ML challenger models trained on the same features, to benchmark the fixed rules."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if

from coppice.defaults import FEATURES, DEFAULT_PROFILE_SETTINGS
from coppice.functions.times import moment
from coppice.operators.hit_model import HitModel, area_under_roc
from coppice.operators.learned_tree import LearnedTree
from coppice.operators.tree import aggregate_cells
from coppice.plans.inputs import deduplicate_applications, deduplicate_with_path
from coppice.sources.outputs import resolve_output_folder, save, save_model
from coppice.sources.tables import read_table

log = logging.getLogger(__name__)


def learned_hit_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: date = date(2023, 1, 1),
) -> DataFrame:
    """Train a hit classifier on the cases before ``split`` and score the later ones.

    The model is saved to ``hit_model`` and reloaded for scoring. Each later application's hit
    probability is written to ``hit_scores`` as ``score``, even if it has feature values unseen in
    training. Logs the ROC AUC on the scored cases.
    """
    applications = read_table(spark, data_dir, "applications")
    folder = resolve_output_folder(spark, output_dir)
    trained_model = HitModel.train(
        _aggregate_training_cells(applications, split), len(FEATURES)
    )
    model = HitModel.load(spark, save_model(folder / "hit_model", trained_model.save))

    holdout = applications.filter(col("submitted_at") >= moment(split))
    predictions = model.with_score(deduplicate_with_path(holdout, FEATURES, "hit"))
    scores = save(folder / "hit_scores", predictions.drop("path"))
    log.info("area under the ROC curve from %s on: %s", split, area_under_roc(scores))
    return scores


def learned_tree_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: date = date(2023, 1, 1),
    bins: int = 64,
) -> DataFrame:
    """Train a decision tree on the cases before ``split`` and assign each application to a leaf.

    The tree uses the standard tree's minimum group size and depth, but learns its own splits. It
    ranks each feature's values by hit rate and evaluates candidate splits at ``bins`` quantiles.
    ``learned_leaves`` holds each leaf's human-readable rule, training case count and hit rate.
    ``learned_leaf_values`` holds each rule's feature values as rows.
    """
    applications = read_table(spark, data_dir, "applications")
    folder = resolve_output_folder(spark, output_dir)
    cells = _aggregate_training_cells(applications, split)
    model_dir = folder / "learned_tree"
    tree = LearnedTree.train(
        cells, FEATURES, DEFAULT_PROFILE_SETTINGS.min_group_size, bins, model_dir
    )
    leaf_values = save(folder / "learned_leaf_values", tree.listed_values())
    leaves = save(folder / "learned_leaves", tree.rules(leaf_values))

    flagged_cases = applications.withColumn(
        "is_training", _is_training_case(split).eqNullSafe(True)
    )
    # Safe to broadcast: a tree of this depth has at most 128 leaves.
    return (
        tree.with_leaf(deduplicate_with_path(flagged_cases, FEATURES, "is_training"))
        .join(broadcast(leaves), "leaf_id", "left")
        .select(
            "application_id", "is_training", "leaf_id", "leaf_size", "leaf_hit_rate"
        )
    )


def _is_training_case(split: date) -> Column:
    return (col("submitted_at") < moment(split)) & col("hit").isNotNull()


def _aggregate_training_cells(applications: DataFrame, split: date) -> DataFrame:
    cases = deduplicate_applications(
        applications.filter(_is_training_case(split)), "hit", *FEATURES
    )
    count_exprs = [count("*").alias("size"), count_if("hit").alias("hits")]
    return aggregate_cells(cases, FEATURES, count_exprs)
