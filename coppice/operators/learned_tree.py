"""A decision tree that predicts hits, with splits learned from the data.

For a binary outcome, the best categorical split puts the values with lower rates on one side. So
each value is target-encoded as its hit rate, and Spark ML learns thresholds on those. A regression
tree on cells, weighted by their size, finds the same splits as a Gini tree on individual cases.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    format_string,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from coppice.operators.frames import literal_rows, materialize
from coppice.operators.value_rates import ValueRates, checkpoint_cells
from coppice.sources.folders import Folder
from coppice.sources.outputs import save_model

# For readability, a condition with more values than this refers to the values table instead.
_MAX_LISTED_VALUES = 500

# Maps a feature index to the (low, high] interval of rates that are routed to a node.
RateRanges = Mapping[int, tuple[float, float]]


@dataclass(frozen=True)
class LearnedTree:
    """A trained decision tree.

    Attributes:
        features: Feature names, in path order.
        rates: The target encoding of feature values.
        model: The model, or None if there were too few cases for any split.
        leaves: Each leaf's node and rate ranges, in the model's leaf order.
    """

    features: Sequence[str]
    rates: ValueRates
    model: DecisionTreeRegressionModel | None
    leaves: Sequence[tuple[Row, RateRanges]]

    @classmethod
    def train(
        cls,
        cells: DataFrame,
        features: Sequence[str],
        min_size: int,
        bins: int,
        model_dir: Folder,
    ) -> Self:
        """Fit a tree up to ``len(features)`` deep, with at least ``min_size`` cases per leaf.

        ``cells`` has ``path``, ``size`` and ``hits``. Values with at least ``min_size`` cases get
        their own rate; rarer and unseen values use the overall rate. Candidate splits lie between
        ``bins`` quantiles of each feature's rates. The model is saved in ``model_dir``.
        """
        checkpointed = checkpoint_cells(cells)
        rates = ValueRates.of(
            checkpointed, len(features), min_size, prior_cases=min_size
        )
        num_cases = checkpointed.totals["size"]
        if num_cases < 2 * min_size:
            return cls(features, rates, None, [(Row(**checkpointed.totals), {})])

        regressor = DecisionTreeRegressor(
            weightCol="size",
            leafCol="leaf_id",
            maxDepth=len(features),
            maxBins=bins,
            minWeightFractionPerNode=(min_size - 0.5) / num_cases,
            seed=0,
        )
        examples = _with_features(checkpointed.frame, rates)
        labelled = examples.selectExpr("features", "size", "hits / size AS label")
        model = regressor.fit(materialize(labelled).frame)
        model_df = cells.sparkSession.read.parquet(
            f"{save_model(model_dir, model.save)}/data"
        )
        return cls(
            features,
            rates,
            model,
            list(_iter_leaves(_load_nodes_by_id(model_df), 0, {})),
        )

    def with_leaf(self, df: DataFrame) -> DataFrame:
        """Add ``leaf_id`` to each row. Requires a ``path`` column."""
        if self.model is None:
            return df.withColumn("leaf_id", lit(0).cast("bigint"))
        predictions = self.model.transform(_with_features(df, self.rates))
        return predictions.select(*df.columns, col("leaf_id").cast("bigint"))

    def listed_values(self) -> DataFrame:
        """Return the included (``one``) or excluded (``none``) values per leaf and feature."""
        conditions = (
            {
                "leaf_id": leaf_id,
                "place": index,
                "feature": self.features[index],
                "range": bounds,
            }
            for leaf_id, (_, ranges) in enumerate(self.leaves)
            for index, bounds in ranges.items()
        )
        counts = self.rates.counts.frame
        schema = "leaf_id bigint, place int, feature string, range array<double>"
        rate = self.rates.rate(col("size"), col("hits"))
        overall = lit(self.rates.overall)
        low, high = col("range")[0], col("range")[1]
        value_in_range, default_in_range = (
            (low < x) & (x <= high) for x in (rate, overall)
        )
        quantifier = when(default_in_range, "none").otherwise("one").alias("quantifier")
        # The broadcast side has at most one row per leaf and feature.
        return (
            counts.join(
                broadcast(literal_rows(counts.sparkSession, conditions, schema)),
                "place",
            )
            .filter(value_in_range != default_in_range)
            .select("leaf_id", "place", "feature", quantifier, "value")
        )

    def rules(self, values_df: DataFrame) -> DataFrame:
        """Return a readable ``rule``, ``leaf_size`` and ``leaf_hit_rate`` per ``leaf_id``."""
        group_cols = ["leaf_id", "place", "feature", "quantifier"]
        counts = values_df.groupBy(*group_cols).count()
        json_value = btrim(to_json(array("value")), lit("[]"))
        value_lists = (
            values_df.join(
                broadcast(counts.filter(col("count") <= _MAX_LISTED_VALUES)), group_cols
            )
            .groupBy(*group_cols)
            .agg(array_join(sort_array(collect_list(json_value)), ", ").alias("values"))
        )
        values = coalesce("values", format_string("its %d listed values", "count"))
        text = format_string("%s is %s of %s", "feature", "quantifier", values).alias(
            "text"
        )
        descriptions = (
            counts.join(value_lists, group_cols, "left")
            .groupBy("leaf_id")
            .agg(sort_array(collect_list(struct("place", text)))["text"].alias("texts"))
        )
        nodes = (
            {"leaf_id": i, **node.asDict()} for i, (node, _) in enumerate(self.leaves)
        )
        metrics = literal_rows(
            values_df.sparkSession, nodes, "leaf_id long, size long, hits long"
        )
        return metrics.join(descriptions, "leaf_id", "left").selectExpr(
            "leaf_id",
            "coalesce(array_join(texts, ' and '), 'all cases') AS rule",
            "size AS leaf_size",
            "try_divide(hits, size) AS leaf_hit_rate",
        )


def _with_features(df: DataFrame, rates: ValueRates) -> DataFrame:
    return rates.encode(df, rates.rate).withColumn(
        "features", array_to_vector(col("inputs"))
    )


def _load_nodes_by_id(model_df: DataFrame) -> dict[int, Row]:
    """Load tree nodes from saved model data, since the Python API does not expose them."""
    nodes = model_df.selectExpr(
        "id",
        "leftChild AS `left`",
        "rightChild AS `right`",
        "split.featureIndex AS place",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        "bigint(round(impurityStats[0])) AS size",
        "bigint(round(impurityStats[1])) AS hits",
    )
    return {node.id: node for node in nodes.collect()}


def _iter_leaves(
    nodes: Mapping[int, Row], node_id: int, ranges: RateRanges
) -> Iterator[tuple[Row, RateRanges]]:
    node = nodes[node_id]
    if node.left < 0:
        yield node, ranges
        return
    low, high = ranges.get(node.place, (0.0, 1.0))
    yield from _iter_leaves(
        nodes, node.left, {**ranges, node.place: (low, node.threshold)}
    )
    yield from _iter_leaves(
        nodes, node.right, {**ranges, node.place: (node.threshold, high)}
    )
