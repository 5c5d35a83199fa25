"""Test that results can be recomputed after all executor state is lost."""

import pytest

from coppice.llm import queries
from tests.llm.support import bag

SHUFFLE_QUERIES = (
    queries.exact_copies,
    queries.near_duplicates,
    queries.packed_sequences,
    queries.token_records,
)


def simulate_executor_loss(spark):
    """Discard all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in list(spark._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)


@pytest.mark.parametrize("query", SHUFFLE_QUERIES, ids=lambda query: query.__name__)
def test_recomputes_result_after_executor_loss(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    expected = bag(result_df)
    simulate_executor_loss(spark)
    assert expected and bag(result_df) == expected
