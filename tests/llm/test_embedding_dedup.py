"""Test embedding duplicate groups against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from signalmine.llm import cosine_tiles, embedding_dedup
from signalmine.llm.embedding_dedup import find_embedding_duplicate_groups
from signalmine.llm.queries import embedding_duplicates
from tests.llm import brute_force
from tests.llm.made_up_texts import with_conflicting_columns
from tests.support import assert_same_rows

EDGE_CASE_VECTORS = [
    (-10, None),
    (-11, None),
    *enumerate(
        [[], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]] * 2, 9000
    ),
    (9100, [-math.inf, 1.0]),
    (9101, [1.0, 0.0]),
    (9101, [1.0, -0.0]),
    (9102, [-1.0, 0.0]),
    (9103, [1.0, 0.0, 0.0]),
    (9104, [3.0]),
    (9105, [0.5]),
    (None, [7.0, 0.1]),
    (None, [0.0, 1.0]),
    (None, None),
]


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def make_clustered_vectors(
    seed: int, n: int, dim: int, decay: float = 1.0
) -> list[tuple]:
    """Generate chains of vectors with cosine similarities above and below 0.95, plus duplicates."""
    rng = np.random.default_rng(seed)
    spectrum = decay ** np.arange(dim)
    vectors = list(rng.normal(size=(n // 5, dim)) * spectrum)
    while len(vectors) < n:
        noise = rng.choice([0, 0.1, 0.3, 0.35]) * rng.normal(size=dim) * spectrum
        vectors.append(vectors[rng.integers(len(vectors))] + noise)
    return list(zip(rng.permutation(n).tolist(), np.array(vectors).tolist()))


@pytest.mark.parametrize(
    ("length", "decay", "threshold", "tile_size"),
    [(64, 1.0, 0.95, 512), (24, 0.6, 0.99, 16)],
)
def test_groups_match_brute_force(spark, length, decay, threshold, tile_size):
    rows = make_clustered_vectors(length, 1500, length, decay)
    actual = find_embedding_duplicate_groups(table(spark, rows), threshold, tile_size)
    actual = assert_same_rows(actual, brute_force.embedding_groups(rows, threshold))
    assert any(0 < row[1] < row[3] - 1 for row in actual) and any(
        row[1] == 0 for row in actual
    )


def test_handles_skewed_groups_edge_cases_and_small_blocks(salting_spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "NUMBERS_PER_BLOCK", 8 * 20)
    monkeypatch.setattr(embedding_dedup, "_BOXES_PER_GROUP", 4)
    rows, rng = make_clustered_vectors(1, 300, 8, 0.5), np.random.default_rng(2)
    rows += [(1000 + i, rows[0][1]) for i in range(300)]
    rows += enumerate((np.ones(8) + 0.02 * rng.normal(size=(300, 8))).tolist(), 2000)
    rows += EDGE_CASE_VECTORS
    input_df = with_conflicting_columns(table(salting_spark, rows)).selectExpr(
        "*", "1 vector", "2 key"
    )
    actual = find_embedding_duplicate_groups(input_df, tile_size=7)
    assert_same_rows(actual, brute_force.embedding_groups(rows))


def test_threshold_is_inclusive_at_any_magnitude(spark):
    # This vector's cosine similarity to (1, 0, 0, 0, 0) is exactly 19 / 20.
    boundary_vector = [19.0, 5.0, 3.0, 2.0, 1.0]
    rows = [
        (1, [2.0**-1000, 0.0, 0.0, 0.0, 0.0]),
        (2, [value * 2.0**900 for value in boundary_vector]),
        (3, [19.0 - 1e-10, -5.0, -3.0, -2.0, -1.0]),
    ]
    expected = [(1, 1, 1, 2, True), (2, 1, 1, 2, False), (3, 0, 3, 1, True)]
    assert_same_rows(find_embedding_duplicate_groups(table(spark, rows)), expected)


@pytest.mark.parametrize("length", [8, 64, 4096])
def test_single_precision_bounds_do_not_prune_pairs_at_threshold(length):
    # The pairs differ only on the leading axes, so the first bound equals their cosine similarity.
    rng = np.random.default_rng(length)
    n = 400
    n_leading = length // 4
    planes = np.linalg.qr(rng.normal(size=(n, n_leading, 2)))[0]
    cosines = 0.95 + np.resize([1e-12, -1e-12], (n, 1))
    paired_vectors = cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]
    unrotated_axes = cosine_tiles.PrincipalAxes(
        np.empty((0, 0)), np.empty(0), np.empty(0)
    )
    left, right = (
        cosine_tiles.Tile(
            np.arange(n),
            np.pad(vectors, [(0, 0), (0, length - n_leading)]),
            unrotated_axes,
        )
        for vectors in (planes[..., 0], paired_vectors)
    )
    left_idx, right_idx = np.nonzero(left.links(right, 0.95))
    assert left_idx[left_idx == right_idx].tolist() == list(range(0, n, 2))


def test_compares_vectors_above_rotation_dimension_limit(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MAX_TURNED_LENGTH", 8)
    rows = make_clustered_vectors(3, 100, 16)
    actual = find_embedding_duplicate_groups(table(spark, rows))
    assert_same_rows(actual, brute_force.embedding_groups(rows))


def test_high_dimensional_vector_does_not_shrink_other_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "NUMBERS_PER_BLOCK", 100)
    rows = enumerate([*[[1.0, 2.0]] * 120, *[[1.0] * 500] * 2])
    assigned_df, n_blocks = embedding_dedup._assign_blocks(
        table(spark, [*rows]).toDF("node", "vector"), 64
    )
    expected_sizes = [(0, 50), (1, 50), (2, 20), (3, 1), (4, 1)]
    assert (
        len(assert_same_rows(assigned_df.groupBy("block").count(), expected_sizes))
        == n_blocks
    )


def test_prunes_distant_block_pairs(spark):
    rng = np.random.default_rng(4)
    low_rank = rng.normal(size=(4000, 3)) @ np.linalg.qr(rng.normal(size=(32, 3)))[0].T
    vectors = table(spark, list(enumerate(low_rank.tolist()))).toDF("vec_id", "vector")
    axes = embedding_dedup.compute_principal_axes(vectors)
    assert axes.deviations[2] > 0.5 and axes.deviations[3] < 1e-6
    nodes = embedding_dedup.index_by_space_filling_curve(
        vectors, spark.sparkContext.broadcast(axes)
    )
    pairs = embedding_dedup.find_candidate_block_pairs(
        nodes.selectExpr("*", "node div 40 AS block"), 100, 0.95
    )
    assert 100 < pairs.count() < math.comb(101, 2) / 3


def test_tight_cluster_is_linked_without_all_pairs_comparison(monkeypatch):
    calls = []
    original_links = cosine_tiles.Tile.links
    monkeypatch.setattr(cosine_tiles, "_LINKS_PER_MERGE", 500)
    monkeypatch.setattr(
        cosine_tiles.Tile,
        "links",
        lambda *args: calls.append(args) or original_links(*args),
    )
    vectors = 1 + 0.01 * np.random.default_rng(5).normal(size=(2000, 16))
    arrow_table = pa.table(
        {"node": range(2000), "copies": [2] * 2000, "vector": vectors.tolist()}
    )
    axes = cosine_tiles.PrincipalAxes(np.eye(16), np.zeros(16), np.ones(16))
    block = cosine_tiles.Block(arrow_table, axes, 100)
    actual = block.compare(block, 0.95).to_pydict()
    assert actual == {
        "node": list(range(2000)),
        "n_links": [3998] * 2000,
        "parent": [0] * 2000,
    }
    assert len(calls) == 20
    left, right = (
        cosine_tiles.Block(half, axes, 100)
        for half in (arrow_table[:1000], arrow_table[1000:])
    )
    assert left.compare(right, 0.95)["parent"].to_pylist() == [0] * 1001 + [1000] * 999


@pytest.mark.parametrize("noise", [0.1, 0.2, 0.3])
def test_loose_clusters_match_brute_force_without_materializing_all_links(
    monkeypatch, noise
):
    link_counts = []
    original_connect = cosine_tiles._LinkAccumulator._connect
    monkeypatch.setattr(
        cosine_tiles._LinkAccumulator,
        "_connect",
        lambda *args: link_counts.append(len(args[1])) or original_connect(*args),
    )
    rng, n = np.random.default_rng(6), 1200
    vectors = rng.choice([-1, 1], size=(3, 32))[np.arange(n) % 3] + noise * rng.normal(
        size=(n, 32)
    )
    arrow_table = pa.table(
        {"node": range(n), "copies": [1] * n, "vector": vectors.tolist()}
    )
    axes = cosine_tiles.PrincipalAxes(np.eye(32), np.zeros(32), np.ones(32))
    block = cosine_tiles.Block(arrow_table, axes, 500)
    actual = zip(*block.compare(block, 0.95).to_pydict().values())
    expected = brute_force.embedding_groups(list(enumerate(vectors.tolist())))
    assert assert_same_rows(actual, [row[:3] for row in expected if row[1]])
    assert sum(link_counts) < 10 * n


def test_dense_tile_is_exact_at_threshold():
    # Cosine similarity to (1, 0, 0, 0, 0) is 19 / 20 for the first vector, just under for the second.
    tile_vectors = [[1.0, 0.0, 0.0, 0.0, 0.0]] * 4, [
        [19.0, 5, 3, 2, 1],
        [19.0 - 1e-10, 5, 3, 2, 1],
    ] * 2
    basis = np.linalg.qr(np.random.default_rng(7).normal(size=(5, 5)))[0]
    axes = cosine_tiles.PrincipalAxes(basis, np.zeros(5), np.ones(5))
    left, right = (
        cosine_tiles.Tile(np.arange(4), np.array(vectors), axes)
        for vectors in tile_vectors
    )
    assert left.links(right, 0.95).tolist() == [[True, False] * 2] * 4


@pytest.mark.parametrize("rows", [[], EDGE_CASE_VECTORS[:6]], ids=["empty", "unusable"])
def test_handles_input_without_valid_vectors(spark, rows):
    actual = find_embedding_duplicate_groups(table(spark, rows))
    assert_same_rows(actual, [(vec_id, 0, vec_id, 1, True) for vec_id, _ in rows])
    with pytest.raises(ValueError):
        find_embedding_duplicate_groups(table(spark, rows), threshold=1.5)


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = brute_force.read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert_same_rows(
        embedding_duplicates(spark, sample_dir), brute_force.embedding_groups(rows)
    )
