"""Tests that check approximate and iterative reports against exact results and invariants."""

import heapq
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import collect_sorted
from tripyard.operators.graphs import MAX_MATRIX_NODES, page_rank, shortest_paths
from tripyard.plans.reports import duckdb_sql, estimates, network
from tripyard.session import create_local_dataframe


@pytest.fixture(scope="module")
def edges(duck):
    return duck.execute(duckdb_sql.ZONE_EDGES).fetchall()


@pytest.fixture(scope="module")
def boroughs(duck):
    return dict(duck.execute("SELECT location_id, borough FROM taxi_zones").fetchall())


def test_fare_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, duck
):
    monthly_fares = duck.execute(duckdb_sql.SORTED_MONTHLY_FARES).fetchall()
    groups = {(fleet, month): fares for fleet, month, fares in monthly_fares}
    actual = estimates.approx_fare_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for fleet, month, trips, *quantiles in actual:
        fares, tolerance = groups[fleet, month], 0.001 * trips + 1
        assert trips == len(fares) and quantiles == sorted(quantiles)
        for probability, fare in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(fares, fare) + 1
            max_rank = bisect_right(fares, fare)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * trips <= max_rank + tolerance
            )


def test_distinct_trips_are_estimated_within_five_percent(spark, data_dir, duck):
    exact = {
        row[:2]: row[2:]
        for row in duck.execute(duckdb_sql.DISTINCT_TRIP_COUNTS).fetchall()
    }
    actual = estimates.approx_distinct_trips(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for fleet, file, row_count, trips in actual:
        assert (row_count, pytest.approx(trips, rel=0.05, abs=2)) == exact[fleet, file]


def test_pagerank_is_fixed_point_of_random_walk(spark, data_dir, edges, boroughs):
    scores = dict(network.zone_pagerank(spark, data_dir).collect())
    out_weights, contributions = Counter(), Counter()
    for source, _, trips, _ in edges:
        out_weights[source] += trips
    for source, target, trips, _ in edges:
        contributions[target] += scores[source] * trips / out_weights[source]
    dangling_mass = sum(
        score for zone, score in scores.items() if zone not in out_weights
    )
    base_score = (0.15 + 0.85 * dangling_mass) / len(boroughs)
    assert scores == pytest.approx(
        {zone: base_score + 0.85 * contributions[zone] for zone in boroughs}
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_fastest_paths_match_dijkstra(spark, data_dir, edges):
    adjacency = defaultdict(list)
    for source, target, _, seconds in edges:
        if seconds:
            adjacency[source].append((target, seconds))
    expected = {}
    for start in list(adjacency):
        frontier = [(0, 0, start)]
        while frontier:
            seconds, hops, zone = heapq.heappop(frontier)
            if (start, zone) not in expected:
                expected[start, zone] = (seconds, hops)
                for target, cost in adjacency[zone]:
                    heapq.heappush(frontier, (seconds + cost, hops + 1, target))
        del expected[start, start]
    actual = network.zone_fastest_paths(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_no_node_move_or_community_merge_improves_modularity(
    spark, data_dir, edges, boroughs
):
    actual = network.zone_communities(spark, data_dir).collect()
    community_by_zone = {row.location_id: row.community_id for row in actual}
    undirected_edges = [(a, b, trips) for a, b, trips, _ in edges if a != b]
    undirected_edges += [(b, a, trips) for a, b, trips in undirected_edges]
    total_weight = sum(trips for _, _, trips in undirected_edges)

    def aggregate_weights(source_labels, target_labels):
        """Return normalized edge weights between label groups and each source group's strength."""
        weights, strengths = Counter(), Counter()
        for a, b, trips in undirected_edges:
            weights[source_labels[a], target_labels[b]] += trips / total_weight
            strengths[source_labels[a]] += trips / total_weight
        return weights, strengths

    def modularity(labels):
        weights, strengths = aggregate_weights(labels, labels)
        return sum(
            weights[group, group] - strength**2 for group, strength in strengths.items()
        )

    weights, strengths = aggregate_weights(community_by_zone, community_by_zone)
    zone_weights, zone_strengths = aggregate_weights(
        {zone: zone for zone in community_by_zone}, community_by_zone
    )
    trips_by_zone = {
        zone: round(strength * total_weight)
        for zone, strength in zone_strengths.items()
    }
    assert {row.location_id: row.trips for row in actual} == trips_by_zone
    assert all(
        community_by_zone[label] == label <= zone
        for zone, label in community_by_zone.items()
    )
    assert modularity(community_by_zone) >= modularity(boroughs)
    for a, b in combinations(strengths, 2):
        assert weights[a, b] - strengths[a] * strengths[b] < 1e-9
    for zone, current in community_by_zone.items():
        current_gain = zone_weights[zone, current] - zone_strengths[zone] * (
            strengths[current] - zone_strengths[zone]
        )
        for candidate in {*strengths, "alone"} - {current}:
            assert (
                zone_weights[zone, candidate]
                - zone_strengths[zone] * strengths[candidate]
                < current_gain + 1e-9
            )
    assert network.zone_communities(spark, data_dir).collect() == actual


def test_join_and_matrix_implementations_match_on_full_zone_graph(
    spark, edges, boroughs
):
    nodes_df = create_local_dataframe(spark, zip(boroughs), "node bigint")
    edges_df = create_local_dataframe(
        spark, edges, "source bigint, target bigint, weight bigint, cost bigint"
    )
    node_limits = (0, MAX_MATRIX_NODES)
    join_ranks, matrix_ranks = (
        dict(page_rank(nodes_df, edges_df, 0.3, limit).collect())
        for limit in node_limits
    )
    assert join_ranks == pytest.approx(matrix_ranks, abs=1e-9)
    join_paths, matrix_paths = (
        collect_sorted(shortest_paths(nodes_df, edges_df.dropna(), limit))
        for limit in node_limits
    )
    assert join_paths == matrix_paths
