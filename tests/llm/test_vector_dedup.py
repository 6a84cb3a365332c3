"""Test binary code estimates, and embedding deduplication against brute-force cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from availcast.llm.binary_codes import BinaryCodes
from availcast.llm.vector_dedup import deduplicate_vectors
from tests.llm.corpus import brute_force_link_summary
from tests.support import collect_by_key


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosines(rng, vectors, cosines):
    """Return random unit vectors with the given cosine similarities to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def make_embeddings_df(spark, vectors, keys=None, component=pa.float32()):
    keys = pa.array(range(len(vectors)) if keys is None else keys, pa.int64())
    columns = {
        "vec_id": keys,
        "embedding": pa.array(list(vectors), pa.list_(component)),
    }
    return spark.createDataFrame(
        pa.table(columns | {"kept": keys, "node": keys})
    ).repartition(3)


def get_links_by_vec_id(df):
    return collect_by_key(df, "vec_id", "n_links", "component_id")


@pytest.mark.parametrize(
    ("dimensions", "cosine"), [(3, 0.9), (64, 0.9), (64, 0.2), (130, -0.5)]
)
def test_estimates_are_unbiased_and_within_error_bounds(dimensions, cosine):
    base_vector = np.eye(1, dimensions)
    pair = np.vstack(
        [
            base_vector,
            make_vectors_at_cosines(np.random.default_rng(0), base_vector, cosine),
        ]
    )
    errors, bounds = [], []
    for seed in range(300):
        codes = BinaryCodes.from_rows(BinaryCodes.encode(pair, seed).to_rows())
        errors += list(codes.estimates([0], [1]) - cosine)
        bounds += list(codes.deviations([0], [1], cosine))
    assert abs(np.mean(errors)) < 3.5 * np.std(errors) / np.sqrt(len(errors))
    assert 0.8 < np.std(np.divide(errors, bounds)) < 1.1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_brute_force_with_near_threshold_pairs_and_skew(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(400, 64)))
    duplicates = np.tile(originals[0], (150, 1))
    near_threshold = make_vectors_at_cosines(
        rng, originals, rng.uniform(0.88, 0.92, 400)
    )
    vectors = np.vstack(
        [
            originals,
            near_threshold,
            duplicates,
            make_vectors_at_cosines(rng, duplicates, 0.95) * 7,
        ],
        dtype=np.float32,
    )
    cosines = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
    )
    expected = brute_force_link_summary(
        range(len(vectors)), lambda a, b: cosines[a, b] >= 0.9
    )
    assert (
        get_links_by_vec_id(
            deduplicate_vectors(make_embeddings_df(spark, vectors), block_rows=40)
        )
        == expected
    )


def test_matches_brute_force_for_cluster_straddling_half_threshold_angle(spark):
    angles = np.arccos(0.9) * np.r_[0, np.random.default_rng(2).uniform(-0.6, 0.6, 300)]
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    cosines = vectors @ vectors.T
    expected = brute_force_link_summary(
        range(len(vectors)), lambda a, b: cosines[a, b] >= 0.9
    )
    embeddings_df = make_embeddings_df(spark, vectors, component=pa.float64())
    assert get_links_by_vec_id(deduplicate_vectors(embeddings_df)) == expected


def test_handles_edge_case_vectors_and_keys(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    similar = [[3.0, 4.0], [3e300, 4e300], [3e-300, 4.1e-300], [3.0, 4.0]]
    vectors = [*invalid, *similar, [-3.0, -4.0], [3.0, 4.0, 0.0], [3.0, 4.0]]
    keys = [*range(12), 20, 21, 22, 20, 30, 31, None]
    actual = get_links_by_vec_id(
        deduplicate_vectors(make_embeddings_df(spark, vectors, keys, pa.float64()))
    )
    singletons = {key: (0, key) for key in [*range(12), 30, 31]}
    assert actual == singletons | dict.fromkeys([20, 21, 22], (2, 20))


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_vectors(make_embeddings_df(spark, [])).collect() == []
