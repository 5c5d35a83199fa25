"""Test that queries match their reference SQL and run from the CLI."""

import duckdb
import pytest

from coppice.llm import queries, queries_sql
from coppice.llm.__main__ import main
from tests.llm.support import bag

REFERENCE_SQL = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_sample_corpus_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(REFERENCE_SQL[query])
        assert result_df.columns == expected.columns
        assert bag(result_df) == bag(expected.fetchall())


def test_query_runs_from_cli(spark, sample_dir, tmp_path):
    main(
        [
            "url-verdicts",
            sample_dir,
            "--block",
            "net/",
            "--result-dir",
            f"{tmp_path}/out",
        ]
    )
    blocked = (
        spark.read.parquet(f"{tmp_path}/out").filter("verdict = 'block'").collect()
    )
    assert blocked and all(row.host.endswith(".net") for row in blocked)
