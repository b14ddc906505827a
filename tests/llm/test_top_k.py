import math
import random
from fractions import Fraction

import pytest

from kerbline.llm.top_k import quantize, run_top_inner_products, top_inner_products
from tests.llm import brute_force
from tests.llm.odd_texts import table
from tests.support import read_pandas, collect_sorted_rows


def make_vectors_df(spark, rows):
    return table(
        spark, "vec_id bigint, vector array<bigint>, score string, tile string", rows
    )


def test_sample_embeddings_match_brute_force(spark, data_root):
    corpus = str(data_root / "sf0.1")
    embeddings = read_pandas(corpus, "embeddings")
    rows = [
        (row.vec_id, [math.floor(64 * float(x)) for x in row.embedding])
        for row in embeddings.itertuples()
    ]
    expected = brute_force.top_inner_products(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )
    assert collect_sorted_rows(run_top_inner_products(spark, corpus)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "tile_values", [2**21, 400], ids=["one tile", "many tiles and blocks"]
)
def test_handles_ties_duplicates_and_variable_length_vectors(spark, tile_values):
    rng = random.Random(0)
    rows = [
        (n, [rng.randint(-2, 2) for _ in range(rng.choice([0, 3, 12, 12]))])
        for n in range(-20, 100)
    ]
    rows += [(n, [2] * 12) for n in range(160, 100, -1)] + [rows[5], (200, [0] * 12)]
    # The differences between these scores are too small to resolve in double precision.
    rows += [(300 + n, [2**30, n, 1]) for n in range(8)]
    queries = rows[::3]
    result = top_inner_products(
        make_vectors_df(spark, queries * 2),
        make_vectors_df(spark, rows),
        5,
        tile_values=tile_values,
    )
    assert collect_sorted_rows(result) == sorted(
        brute_force.top_inner_products(queries, rows, 5)
    )


def test_skips_invalid_vectors_and_ranks_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, -0.01]),
        (2, [0.5, 0.5]),
        (None, [1.0, 1.0]),
        (3, None),
        (4, [1.0, None]),
    ]
    rows += [(5, [math.nan, 1.0]), (6, [-math.inf, 1.0]), (7, [1.0, math.inf])]
    embeddings = table(spark, "vec_id bigint, embedding array<float>", rows)
    quantized_df = embeddings.select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    assert collect_sorted_rows(top_inner_products(quantized_df, quantized_df, 20)) == [
        (1, 1, 2, 2016),
        (2, 1, 1, 2016),
    ]
    assert collect_sorted_rows(
        top_inner_products(quantized_df, quantized_df, 1, skip_own=False)
    ) == [(1, 1, 1, 4097), (2, 1, 2, 2048)]


@pytest.mark.parametrize("k", [2, 9])
def test_ranks_large_finite_vectors_and_clamps_scores_to_bigint_range(spark, k):
    def clamp_to_bigint(value: int) -> int:
        return max(-(2**63), min(value, 2**63 - 1))

    components = [
        [1.0, 0.5],
        [1e9, 1.0],
        [1e9, 1e9],
        [1e9, -1e9],
        [2e9, 0.0],
        [3e9, 0.0],
        [1e30, 0.0],
        [1e308, 1.0],
    ]
    rows = list(enumerate([*components, [-1e9, 0.0], [-1e30, 0.0], [0.0, 1.0]]))
    quantized_df = table(spark, "vec_id bigint, x array<double>", rows).select(
        "vec_id", quantize("x", 64).alias("vector")
    )
    quantized_vectors = [
        [clamp_to_bigint(math.floor(64 * Fraction(x))) for x in vector]
        for _, vector in rows
    ]
    expected = []
    for query_id, query in enumerate(quantized_vectors):
        ranking = sorted(
            (-clamp_to_bigint(math.sumprod(query, vector)), vec_id)
            for vec_id, vector in enumerate(quantized_vectors)
        )
        candidates = [
            (vec_id, -negated_score)
            for negated_score, vec_id in ranking
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, *candidate)
            for rank, candidate in enumerate(candidates[:k], start=1)
        ]
    assert (
        collect_sorted_rows(top_inner_products(quantized_df, quantized_df, k))
        == expected
    )


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    for queries, candidates in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert top_inner_products(queries, candidates, 3).collect() == []
