"""Tests comparing operators to brute force on random rows with a hot key, nulls and duplicates."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations, groupby
from math import nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import after, assert_same_rows, collect_sorted
from tripyard.operators import checks
from tripyard.operators.communities import modularity_communities
from tripyard.operators.components import connected_components
from tripyard.operators.dedup import prefer_highest, prefer_lowest, deduplicate_by_key
from tripyard.operators.graphs import page_rank, shortest_paths
from tripyard.operators.ordinal import with_row_index
from tripyard.operators.proximity import with_nearby_count
from tripyard.operators.quantiles import interpolated_quantiles
from tripyard.operators.running import with_running_max, with_running_sum
from tripyard.operators.sessions import Sessionizer
from tripyard.session import create_local_dataframe


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def frame(spark):
    return lambda rows, schema: create_local_dataframe(spark, rows, schema).repartition(
        3
    )


def draw_skewed_key(rng):
    return rng.choice([1, 1, 1, 2, 3, None])


def test_deduplicate_by_key_follows_preferences_with_nulls_last(frame):
    null_key_rows = [(None, None, 1), (None, 5.0, None), (None, 5.0, 2)]
    rows = [*null_key_rows, (1, -1.0, 9), (1, None, 0), (2, None, None)]
    preferences = [prefer_highest("fare"), prefer_lowest("kind")]
    deduplicated = deduplicate_by_key(
        frame(rows, "key int, fare double, kind int"), ["key"], preferences
    )
    assert collect_sorted(deduplicated) == [
        (None, 5.0, 2),
        (1, -1.0, 9),
        (2, None, None),
    ]


@pytest.mark.parametrize(
    "running, fold", [(with_running_sum, None), (with_running_max, max)]
)
def test_running_aggregates_carry_across_chunks(frame, draw, running, fold):
    positions = draw.sample(range(-500, 500), 300)
    rows = [
        (draw_skewed_key(draw), position, draw.randint(-50, 50))
        for position in positions
    ]
    result = running(
        frame(rows, "key int, place int, value int"),
        "so_far",
        F.col("value"),
        by=["key"],
        order="place",
        chunk=F.floor(F.col("place") / 37),
    )
    expected = []
    for key in (1, 2, 3, None):
        group = sorted(row for row in rows if row[0] == key)
        totals = accumulate((value for _, _, value in group), fold)
        expected += [(*row, total) for row, total in zip(group, totals)]
    assert_same_rows(result.collect(), expected)


def test_row_index_is_contiguous_across_partitions(spark, frame, draw):
    values = [draw.choice([0, draw.randint(0, 10**6)]) for _ in range(2000)]
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = create_local_dataframe(
        no_coalesce_session, [(value,) for value in values], "value int"
    )
    assert collect_sorted(with_row_index(df, [F.desc("value")])) == list(
        enumerate(sorted(values)[::-1])
    )


def test_quantiles_match_numpy(frame, draw):
    pool = [
        0.0,
        12.0,
        12.0,
        -3.5,
        1e9,
        *(draw.lognormvariate(0, 3) for _ in range(200)),
    ]
    rows = [(draw_skewed_key(draw), draw.choice(pool)) for _ in range(600)] + [
        (4, 7.0),
        (5, None),
    ]
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    result = interpolated_quantiles(
        frame(rows, "key int, value double"), ["key"], "value", quantiles
    )
    groups = {
        key: [value for row_key, value in rows if row_key == key]
        for key in (1, 2, 3, 4)
    }
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(result.collect(), expected)


def brute_force_sessions(events, gap, shared):
    """Sessionize (key, time) events into (start, end, key, count) rows."""
    rows = []
    by_key = [[event for event in events if event[0] == key] for key in dict(events)]
    timelines = [events] if shared else by_key
    for timeline in timelines:
        ordered = sorted(timeline, key=lambda event: event[1])
        session_ids = accumulate(
            (b[1] - a[1] > gap for a, b in zip(ordered, ordered[1:])), initial=0
        )
        for _, session_events in groupby(
            zip(session_ids, ordered), key=lambda pair: pair[0]
        ):
            keys, times = zip(*(event for _, event in session_events))
            rows += [
                (times[0], times[-1] + gap, *key_count)
                for key_count in Counter(keys).items()
            ]
    return rows


@pytest.mark.parametrize("shared", [True, False])
@pytest.mark.parametrize("gap", [300, 7000, 86_400])
def test_sessions_match_brute_force(frame, draw, shared, gap):
    deltas = (
        draw.choice([0, 1, gap // 2, gap, gap, gap, gap + 1, 3 * gap])
        for _ in range(900)
    )
    events = [(draw_skewed_key(draw), after(second)) for second in accumulate(deltas)]
    events += [
        (9, after(-10 * 86_400 + step * gap)) for step in range(3 * 86_400 // gap)
    ]
    df = frame(events, "key int, time timestamp_ntz")
    result = Sessionizer(["key"], gap, shared).cut(df, "time")
    assert_same_rows(
        result.collect(), brute_force_sessions(events, timedelta(seconds=gap), shared)
    )


def test_nearby_counts_match_brute_force(frame, draw):
    def generate_events(count):
        jitter = [0, 0, 0.001, -0.001]
        seconds = (
            draw.randint(-40, 40) * 5 + draw.choice(jitter) for _ in range(count)
        )
        return [(draw_skewed_key(draw), after(second)) for second in seconds]

    rows = generate_events(150)
    events = generate_events(300)
    schema = "key int, time timestamp_ntz"
    result = with_nearby_count(
        frame(rows, schema), frame(events, schema), "near", "key", "time", 30
    )

    def count_nearby(key, time):
        nearby_keys = (
            event_key
            for event_key, ts in events
            if abs(ts - time) <= timedelta(seconds=30)
        )
        return sum(key is not None and event_key == key for event_key in nearby_keys)

    assert_same_rows(result.collect(), [(*row, count_nearby(*row)) for row in rows])


@pytest.mark.parametrize("max_task_edges", [25, 10_000])
def test_connected_components_handle_long_chains_and_hubs(frame, draw, max_task_edges):
    chain = draw.sample(range(300), 300)
    hub = range(1000, 1200)
    pairs = range(2000, 2040, 2)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 1000) for leaf in hub),
        *((n, n + 1) for n in pairs),
    ]
    edges += [(chain[1], chain[0]), (5000, 5000)]
    result = connected_components(
        frame(edges, "source bigint, target bigint"), max_task_edges
    )
    members = result.groupBy("component").agg(F.collect_list("node")).collect()
    components = {frozenset(nodes) for _, nodes in members}
    assert components == {
        frozenset(chain),
        frozenset(hub),
        *(frozenset((n, n + 1)) for n in pairs),
    }
    assert result.count() == 540


def test_join_based_page_rank_matches_matrix_solution(frame):
    nodes = frame([(node,) for node in range(5)], "node bigint")
    edges = [(0, 1, 3), (0, 2, 1), (1, 1, 2), (1, 0, 1), (2, 3, 5)]
    edges = frame(edges, "source bigint, target bigint, weight bigint")
    matrix_ranks, join_ranks = (
        dict(page_rank(nodes, edges, 0.1, limit).collect()) for limit in (5, 4)
    )
    assert join_ranks == pytest.approx(matrix_ranks, abs=1e-9)


@pytest.mark.parametrize("max_matrix_nodes", [5, 4])
def test_shortest_paths_prefer_fewer_hops_at_equal_cost(frame, max_matrix_nodes):
    nodes = frame([(node,) for node in range(5)], "node bigint")
    edges = [
        (0, 1, 2),
        (1, 2, 3),
        (0, 2, 5),
        (2, 3, 1),
        (0, 3, 7),
        (1, 0, 4),
        (3, 3, 1),
    ]
    edges = frame(edges, "source bigint, target bigint, cost bigint")
    paths = shortest_paths(nodes, edges, max_matrix_nodes)
    assert collect_sorted(paths) == [
        (0, 1, 2, 1),
        (0, 2, 5, 1),
        (0, 3, 6, 2),
        (1, 0, 4, 1),
        (1, 2, 3, 1),
        (1, 3, 4, 2),
        (2, 3, 1, 1),
    ]


def test_communities_recover_cliques_despite_misleading_initial_groups(frame):
    groups = ["a", "a", "b", "b", "b", None, "a"]
    edges = [
        (*pair, 4)
        for clique in ((0, 1, 2), (3, 4, 5))
        for pair in combinations(clique, 2)
    ]
    edges += [(3, 2, 1), (1, 0, 1), (6, 6, 9)]
    edges = frame(edges, "source long, target long, weight long")
    nodes = frame(list(enumerate(groups)), "node long, group string")
    result = collect_sorted(modularity_communities(nodes, edges))
    assert result == [(0, 9, 0), (1, 9, 0), (2, 9, 0), (3, 9, 3), (4, 8, 3), (5, 8, 3)]


def test_checks_count_violations_and_skip_nulls(frame):
    df = frame([(-1.0,), (0.0,), (1.0,), (1.0,), (None,), (nan,)], "value double")
    quality_checks = [
        checks.not_null("value"),
        checks.unique("value"),
        checks.non_negative("value"),
        checks.positive("value"),
        checks.accepted_values("value", [0.0]),
        checks.accepted_values("value", frame([(1.0,), (None,)], "known double")),
        checks.QueryCheck("true_is_one", "SELECT count(*) > 0 FROM {table}", 1),
        checks.QueryCheck("wrong_count", "SELECT count(*) FROM {table}", 5),
        checks.QueryCheck("no_answer", "SELECT 'x' FROM {table} WHERE false", "x"),
    ]
    results = checks.run_checks("numbers", df, quality_checks).collect()
    assert [result.violations for result in results] == [2, 1, 1, 2, 3, 2, 0, 1, 1]
    assert all(result.rows_checked == 6 for result in results)
    assert all(result.passed == (result.violations == 0) for result in results)
    with pytest.raises(checks.CheckFailedError, match="not_null on numbers.value"):
        checks.require_checks("numbers", df, quality_checks[:1])
