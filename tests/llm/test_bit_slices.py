import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from tabprep.llm.bit_slices import build_index, search
from tabprep.llm.queries import nearest_vectors
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, load

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_search(embeddings, is_query, k):
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in embeddings
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id in filter(is_query, vectors):
        scores = {
            key: sum(x * y for x, y in zip(vectors[query_id], other))
            for key, other in vectors.items()
        }
        top_k = sorted(scores.keys() - {query_id}, key=lambda key: (-scores[key], key))[
            :k
        ]
        yield from (
            (query_id, rank, key, scores[key])
            for rank, key in enumerate(top_k, start=1)
        )


def test_nearest_vectors_matches_brute_force(spark, tables):
    embeddings = zip(
        *load(tables, "embeddings").select(["vec_id", "embedding"]).to_pydict().values()
    )
    result_df = nearest_vectors(spark, tables)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result_df.collect(),
        brute_force_search(embeddings, lambda vec_id: vec_id % 50 == 0, 5),
    )


@pytest.mark.parametrize(("block_rows", "k"), [(10_000, 5), (70, 3), (9, 12)])
def test_search_handles_ties_and_edge_cases_across_block_sizes(spark, block_rows, k):
    rng = np.random.default_rng(k)
    vectors = [
        *(rng.integers(-1, 2, (150, 4)) / 256).tolist(),
        *(rng.normal(size=(60, 7)) * 10.0 ** rng.integers(-3, 5, (60, 1))).tolist(),
        *[[0.5, -0.5]] * 70,
        *[
            None,
            [],
            [0.0],
            [-0.0, -1e-300],
            [None, 1.0],
            [math.nan],
            [1.0, math.inf],
            [-math.inf],
        ],
    ]
    embeddings = list(
        zip(rng.permutation(np.arange(-40, len(vectors) - 40)).tolist(), vectors)
    )
    embeddings += [embeddings[0], embeddings[0], (None, [9.0])]
    df = with_conflicting_columns(spark.createDataFrame(embeddings, EMBEDDINGS_SCHEMA))
    result_df = search(build_index(df, block_rows=block_rows), df, k, block_queries=200)
    assert_same_rows(
        result_df.collect(), brute_force_search(embeddings, lambda vec_id: True, k)
    )


def test_search_handles_few_or_no_candidates(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [-1.0])], EMBEDDINGS_SCHEMA)
    index = build_index(df)
    assert_same_rows(
        search(index, df).collect(), [(0, 1, 1, -65536), (1, 1, 0, -65536)]
    )
    assert (
        search(index, df, k=1, skip_own=False).filter("query_id = vec_id").count() == 2
    )
    assert (
        search(build_index(df.filter("vec_id = 0")), df.filter("vec_id = 0")).collect()
        == []
    )
    assert (
        search(index, df.limit(0)).collect()
        == search(build_index(df.limit(0)), df).collect()
        == []
    )


def test_search_raises_only_when_scores_overflow_64_bits(spark):
    embeddings = [(0, [1e12, -3.0]), (1, [-100.0, 0.5]), (2, [3.0, 1e11])]
    df = spark.createDataFrame(embeddings, EMBEDDINGS_SCHEMA)
    assert_same_rows(
        search(build_index(df), df).collect(),
        brute_force_search(embeddings, lambda vec_id: True, 5),
    )

    df = spark.createDataFrame([(0, [1e9]), (1, [1e9])], EMBEDDINGS_SCHEMA)
    with pytest.raises(PythonException, match="64 bits"):
        search(build_index(df), df).collect()
