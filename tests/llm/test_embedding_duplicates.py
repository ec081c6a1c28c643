"""Test near-duplicate embedding detection against brute-force pairwise comparison."""

import math

import numpy as np

from tests.comparison import assert_meets_specification, assert_same_rows
from tests.llm.corpus import documents
from wicketflow.llm import embedding_duplicates
from wicketflow.llm.embedding_duplicates import find_duplicate_vectors, passes_needed
from wicketflow.llm.queries import near_duplicate_embeddings

_SCHEMA = "vec_id long, embedding array<double>"


def _vector_at_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to ``vector``."""
    direction = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ direction) * direction
    return cosine * direction + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_groups_larger_than_window_and_edge_case_vectors_match_reference_sql(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(embedding_duplicates, "_BLOCK_VECTORS", 100)
    rng = np.random.default_rng(0)
    centre = rng.standard_normal(16)
    chain = [rng.standard_normal(16)]
    for _ in range(20):
        chain.append(_vector_at_cosine(chain[-1], 0.96, rng))
    cluster = [
        _vector_at_cosine(centre, cosine, rng) for cosine in rng.uniform(0.96, 1, 400)
    ]
    valid = [
        *chain,
        *cluster,
        *[cluster[0]] * 30,
        3 * chain[0],
        *rng.standard_normal((200, 16)),
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    vectors = [*invalid, [1.0, 2.0], [2.0, 4.0], [1.0, 2.0, 0.0], *map(list, valid)]
    rows = [*enumerate(vectors), (len(vectors) - 1, vectors[-1])]
    documents(session, rows, _SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")

    result_df = near_duplicate_embeddings(session, tmp_path)
    assert_meets_specification(
        result_df.dtypes, result_df, near_duplicate_embeddings, tmp_path
    )


def test_recalls_pairs_at_threshold_and_never_links_pairs_below(session):
    rng = np.random.default_rng(1)
    originals = rng.standard_normal((2500, 48))
    neighbours = [
        _vector_at_cosine(v, 0.9501 if n % 2 else 0.9499, rng)
        for n, v in enumerate(originals)
    ]
    edge_cases = [(None, [1e300, 1e300]), (-1, [1e-300, 1e-300]), (None, None)]
    rows = [*enumerate(map(list, [*originals, *neighbours])), *edge_cases]
    result_rows = find_duplicate_vectors(documents(session, rows, _SCHEMA)).collect()

    linked_ids = {row.vec_id for row in result_rows if row.n_links} - {None, -1}
    assert all(vec_id % 2 for vec_id in linked_ids) and len(linked_ids) >= 0.99 * 2500
    null_id_rows = [row for row in result_rows if row.vec_id is None]
    assert_same_rows(null_id_rows, [(None, 1, -1, False), (None, 0, None, False)])


def test_recalls_pairs_in_dense_cluster(session, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "_BLOCK_VECTORS", 200)
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(64)
    # A third of the rows have a pairwise cosine similarity of about 0.9: high, but below threshold.
    cluster = [_vector_at_cosine(centre, math.sqrt(0.9), rng) for _ in range(2000)]
    neighbours = [_vector_at_cosine(vector, 0.9501, rng) for vector in cluster[:300]]
    vectors = np.array([*cluster, *neighbours, *rng.standard_normal((3700, 64))])
    embeddings_df = documents(session, list(enumerate(vectors.tolist())), _SCHEMA)
    result_rows = sorted(find_duplicate_vectors(embeddings_df, window=16).collect())

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_links = np.array(
        [np.count_nonzero(unit_vectors @ v >= 0.95) - 1 for v in unit_vectors]
    )
    missed_links = expected_links - [row.n_links for row in result_rows]
    assert (
        missed_links.min() == 0 and missed_links.sum() <= 0.005 * expected_links.sum()
    )


def test_pass_count_increases_with_table_size():
    assert (
        passes_needed(10**4, 0.95, 128, 1e-3)
        < passes_needed(10**9, 0.95, 128, 1e-3)
        < 100
    )
