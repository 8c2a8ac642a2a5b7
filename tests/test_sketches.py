"""Compare sketch estimates with exact counts."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, concat_ws, floor, lit, sqrt
from logsentry.operators import sketches
from logsentry.plans.database.forensics import approx_frequent_sql_tokens
from logsentry.plans.web.clients import (
    approx_distinct_clients,
    approx_web_feature_quantiles,
)
from tests.support.results import collect_by_key


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequency_estimates(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        token for token, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for token, (estimate, n_total) in estimates.items():
        assert n_total == total
        assert exact_counts[token] >= 0.001 * total
        assert abs(estimate - exact_counts[token]) <= 0.001 * total


def test_finds_frequent_tokens_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows, id_col = 400_000, col("id")
    text_col = concat_ws(" ", concat(lit("rare"), id_col), floor(sqrt(id_col)))
    texts_df = spark.range(num_rows, numPartitions=5).select(text_col.alias("text"))
    exact_counts = Counter(
        token for n in range(num_rows) for token in (f"rare{n}", str(int(n**0.5)))
    )
    estimates = collect_by_key(sketches.find_frequent_tokens(texts_df, "text"))
    assert estimates
    assert_frequency_estimates(estimates, exact_counts)
