import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted
from tripyard.llm import duckdb_sql, queries
from tripyard.llm.hamming_search import MultiIndex, find_nearest_neighbors, sign_code
from tripyard.session import create_local_dataframe


def codes(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "id bigint, code binary"), "shard", "rank"
    )


@pytest.mark.parametrize(
    ("count", "width", "k"), [(1, 1, 1), (300, 2, 7), (2000, 8, 10), (90, 21, 90)]
)
def test_index_matches_linear_scan(count, width, k):
    items = np.random.default_rng(count).integers(0, 256, (count, width), np.uint8)
    query_codes = np.concatenate([items[:10], ~items[:10]])
    distances = np.bitwise_count(query_codes[:, None] ^ items).sum(2, np.int64)
    expected = np.sort(distances << 32 | np.arange(count))[:, :k]
    assert (MultiIndex(items).search(query_codes, k) == expected).all()


def test_search_stops_early_once_radius_covers_nearest_neighbor(monkeypatch):
    items = np.random.default_rng(0).integers(0, 256, (5000, 8), np.uint8)
    index, radii = MultiIndex(items), []
    probe = index._probe
    monkeypatch.setattr(
        index, "_probe", lambda *args: radii.append(args[1]) or probe(*args)
    )
    index.search(items[:5] ^ np.array([3, 0, 0, 0, 0, 0, 0, 0], np.uint8), 1)
    assert radii == [0, 0, 0]


def test_breaks_ties_by_id_across_shards_and_blocks_with_skewed_codes(spark):
    rng = np.random.default_rng(1)
    rows = [(n, b"\0\0\0" if n % 3 == 0 else rng.bytes(3)) for n in range(300)]
    result = find_nearest_neighbors(
        codes(spark, rows[:20]), codes(spark, rows), 5, shard_rows=70, block_rows=6
    )
    expected = [
        (query_id, rank, item_id, distance)
        for query_id, query_code in rows[:20]
        for rank, (distance, item_id) in enumerate(
            sorted(
                ((int.from_bytes(query_code) ^ int.from_bytes(c)).bit_count(), n)
                for n, c in rows
            )[:5],
            1,
        )
    ]
    assert collect_sorted(result) == expected


def test_handles_null_duplicate_and_short_codes(spark):
    rows = [
        (1, b"\x01\x00"),
        (1, b"\x01\x00"),
        (2, b"\x01"),
        (3, None),
        (None, b"\x01"),
        (4, b""),
    ]
    result = find_nearest_neighbors(
        codes(spark, rows[:2] + rows[3:5]), codes(spark, rows)
    )
    assert collect_sorted(result) == [(1, 1, 1, 0), (1, 2, 2, 0), (1, 3, 4, 1)]


def test_handles_empty_queries_or_items(spark):
    non_empty_df = codes(spark, [(1, b"a")])
    empty_df = codes(spark, [])
    assert (
        find_nearest_neighbors(non_empty_df, empty_df).collect()
        == find_nearest_neighbors(empty_df, non_empty_df).collect()
        == []
    )


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 2.0, 2.0, 3.0], [], None]
    df = create_local_dataframe(
        spark, [(vector,) for vector in vectors], "v array<float>"
    )
    assert [row[0] for row in df.select(sign_code("v")).collect()] == [
        b"\x87\x80",
        None,
        None,
    ]


def test_query_matches_brute_force(spark, corpus_dir, corpus_views):
    result = queries.nearest_embeddings(spark, corpus_dir)
    assert_matches_sql(result, corpus_views, duckdb_sql.NEAREST_SIGN_CODES)
