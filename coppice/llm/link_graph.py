"""Propagate trust and distrust scores over the host link graph.

Trust is personalised PageRank seeded from trusted hosts (TrustRank, Gyöngyi et al., 2004). Distrust
is seeded from blocked hosts and runs on the reversed graph, since a host controls its outgoing
links but not its incoming ones (Anti-TrustRank, Krishnan and Raj, 2006).
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from coppice.operators.frames import SizedFrame, materialize
from coppice.operators.joins import lookup_join

_LINKS_PER_CHUNK = 1024
# Accept an extrapolation only if it reduces the sum of squared residuals by this factor.
_MIN_EXTRAPOLATION_GAIN = 10


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for the seeds and all hosts reachable from them.

    ``edges`` holds distinct ``source`` and ``target`` hosts. ``seeds`` holds a ``host`` with
    ``trust`` and ``distrust`` weights. The weights are not normalised, so scores are comparable
    across graph sizes. Each host distributes a ``damping`` fraction of its score evenly among its
    neighbours. Each score is propagated in checkpointed iterations until the remaining change,
    summed over all hosts, is at most ``tolerance``. This also bounds the error for any one host.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and under 1, and the tolerance positive"
        )
    seeds = materialize(seeds.filter("trust > 0 OR distrust > 0")).frame
    hostnames = seeds.select("host").union(
        edges.selectExpr("explode(array(source, target))")
    )
    hosts = materialize(
        hostnames.distinct().withColumn("node", monotonically_increasing_id())
    )
    links = lookup_join(edges, hosts.renamed("source", "node"), ["source"], "inner")
    links = lookup_join(
        links, hosts.renamed("target", "receiver"), ["target"], "inner", edges
    )
    out_links = materialize(links.select("node", "receiver")).frame
    seeds = seeds.join(hosts.join_side, "host")

    trust, distrust = (
        _page_rank(
            graph, seeds.selectExpr("node", f"{name} AS weight"), damping, tolerance
        )
        for name, graph in (
            ("trust", out_links),
            ("distrust", out_links.toDF("receiver", "node")),
        )
    )
    return (
        trust.toDF("node", "trust")
        .join(distrust.toDF("node", "distrust"), "node", "full")
        .join(hosts.join_side, "node")
        .selectExpr(
            "host", "zeroifnull(trust) AS trust", "zeroifnull(distrust) AS distrust"
        )
    )


def _page_rank(
    links: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` by iteratively propagating residuals (``gain``)."""
    degrees = materialize(links.groupBy("node").agg(count("*").alias("degree")))
    chunks = materialize(
        lookup_join(links, degrees, ["node"], "inner")
        .groupBy("node", pmod(xxhash64("receiver"), _chunk_count()).alias("chunk"))
        .agg(collect_list("receiver").alias("receivers"))
    ).frame

    zero_deltas = {"stride": lit(0.0), "trend": lit(0.0)}
    state = _credit(
        degrees.frame.selectExpr("*", "0D AS score", "0D AS gain").withColumns(
            zero_deltas
        ),
        seeds.select(
            "node", (col("weight").cast("double") * (1 - damping)).alias("share")
        ),
    )
    # Reset the deltas, since extrapolating the seeding step would rescale the seed weights.
    state = state.derive(state.frame.withColumns(zero_deltas))
    min_sum_squares = state.totals["squares"]
    while True:
        state = _credit(state.frame, _compute_contributions(state, chunks, damping))
        # Residuals decay by at least ``damping`` each step, so a geometric series bounds the error.
        if state.totals["pending"] * damping / (1 - damping) <= tolerance:
            return state.frame.filter("score > 0").select("node", "score")
        min_sum_squares = min(min_sum_squares, state.totals["squares"])
        extrapolated, sum_squares = _extrapolate(state)
        # Require improvement over all earlier states, so extrapolation cannot prevent convergence.
        if sum_squares * _MIN_EXTRAPOLATION_GAIN < min_sum_squares:
            state, min_sum_squares = extrapolated, sum_squares


def _credit(state: DataFrame, received: DataFrame) -> SizedFrame:
    """Add the ``received`` contributions to each node's state.

    ``stride`` and ``trend`` are this iteration's changes to the score and the residual (``gain``).
    ``old_stride`` and ``old_trend`` are those of the previous iteration. ``pending`` is the total
    residual still to be propagated.
    """
    sum_columns = ("degree", "score", "gain", "trend", "old_stride", "old_trend")
    return materialize(
        state.selectExpr("node", "degree", "score", "0D", "-gain", "stride", "trend")
        .toDF("node", *sum_columns)
        .union(received.selectExpr("node", "0L", "share", "share", "share", "0D", "0D"))
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .withColumn("stride", col("gain")),
        pending=expr("zeroifnull(sum(if(degree > 0, abs(gain), 0)))"),
        squares=expr("sum(gain * gain)"),
        products=expr("sum(gain * trend)"),
        old_products=expr("sum(gain * old_trend)"),
        trend_squares=expr("sum(trend * trend)"),
        trend_products=expr("sum(trend * old_trend)"),
        old_trend_squares=expr("sum(old_trend * old_trend)"),
    )


def _extrapolate(state: SizedFrame) -> tuple[SizedFrame, float]:
    """Return the state after Anderson acceleration, and its sum of squared residuals.

    The last two updates are extrapolated to minimise the residuals (Anderson, 1965). Residuals soon
    decay at one or two common rates, so extrapolation sums all such iterations at once. Adding any
    multiples of earlier updates leaves the final scores unchanged.
    """
    totals = state.totals
    dot_products = np.array([totals["products"], totals["old_products"]])
    gram_matrix = [
        [totals["trend_squares"], totals["trend_products"]],
        [totals["trend_products"], totals["old_trend_squares"]],
    ]
    # Treat nearly collinear updates as one, or rounding error would dominate the solution.
    coeffs = np.linalg.lstsq(gram_matrix, -dot_products, rcond=1e-10)[0]
    coeff, old_coeff = coeffs.tolist()
    extrapolated = state.frame.withColumns(
        {
            name: col(name) + coeff * col(delta) + old_coeff * col(f"old_{delta}")
            for name, delta in (("score", "stride"), ("gain", "trend"))
        }
    )
    return state.derive(extrapolated), max(
        totals["squares"] + float(coeffs @ dot_products), 0.0
    )


def _compute_contributions(
    state: SizedFrame, chunks: DataFrame, damping: float
) -> DataFrame:
    """Return each link's contribution (``share``) to its target ``node``.

    The adjacency chunks of a high-degree node are spread across tasks to avoid skew.
    """
    senders = state.frame.filter("gain != 0 AND degree > 0")
    share = (damping * col("gain") / col("degree")).alias("share")
    if state.fits_broadcast:
        joined = chunks.join(
            state.derive(senders.select("node", share)).join_side, "node"
        )
    else:
        chunk = explode(sequence(lit(0), _chunk_count() - 1)).alias("chunk")
        joined = chunks.join(
            senders.select("node", share, chunk).hint("merge"), ["node", "chunk"]
        )
    return joined.select(explode("receivers").alias("node"), "share")


def _chunk_count() -> Column:
    return ceil(col("degree") / _LINKS_PER_CHUNK)
