import random
from collections import defaultdict
from itertools import pairwise

import pytest

from docloom.operators import graph
from docloom.plans import credits
from tests.naive.text import tokens
from tests.support import assert_rows, collect_rows


def build_adjacency_list(edges) -> dict:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return dict(neighbours)


def find_connected_components(edges) -> list[set]:
    unvisited = build_adjacency_list(edges)
    components = []
    while unvisited:
        component = set()
        frontier = {next(iter(unvisited))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(unvisited.pop, frontier)) - component
        components.append(component)
    return components


def compute_page_rank(edges, iterations: int) -> list[tuple]:
    neighbours = build_adjacency_list(edges)
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(iterations):
        contribs = {
            node: score / len(neighbours[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 + 0.85 * sum(map(contribs.get, adjacent))
            for node, adjacent in neighbours.items()
        }
    return [(node, len(neighbours[node]), score) for node, score in scores.items()]


def get_credit_edges(data) -> list[tuple]:
    valid_links = data.sql(
        "SELECT film_work_id, person_id FROM person_film_work "
        "WHERE film_work_id IN (SELECT id FROM film_work) AND person_id IN (SELECT id FROM person)"
    )
    return [
        (("film_work", row["film_work_id"]), ("person", row["person_id"]))
        for row in valid_links.to_pylist()
    ]


def test_credit_components(spark, data):
    expected = {film["id"]: (film["id"], 1, 0) for film in data.rows("film_work")}
    for component in find_connected_components(get_credit_edges(data)):
        films = [key for entity, key in component if entity == "film_work"]
        expected |= dict.fromkeys(
            films, (min(films), len(films), len(component) - len(films))
        )
    assert_rows(
        credits.credit_components(spark, data.dir),
        [(key, *group) for key, group in expected.items()],
    )


def test_namesake_clusters(spark, data):
    names = {person["id"]: person["full_name"] for person in data.rows("person")}
    namesakes = defaultdict(set)
    for film, (_, person) in get_credit_edges(data):
        if name_tokens := tokens(names[person]):
            namesakes[film, *name_tokens].add(person)
    clusters = find_connected_components(
        pair for people in namesakes.values() for pair in pairwise(people)
    )
    expected = [
        (person, names[person], min(cluster), len(cluster))
        for cluster in clusters
        for person in cluster
    ]
    assert_rows(credits.namesake_clusters(spark, data.dir), expected)


def test_credit_rank(spark, data):
    expected = [
        (*node, degree, score)
        for node, degree, score in compute_page_rank(get_credit_edges(data), 20)
    ]
    assert_rows(credits.credit_rank(spark, data.dir), expected)


@pytest.mark.parametrize("remainder", [0, 100, 10_000])
def test_connected_components_on_long_chain_star_and_random_edges(
    spark, monkeypatch, remainder
):
    monkeypatch.setattr(graph, "REMAINDER_EDGES", remainder)
    rng = random.Random(1)
    edges = [*pairwise(range(3000)), *((-1, leaf) for leaf in range(5000, 6000))]
    edges += [tuple(rng.sample(range(10_000, 12_000), 2)) for _ in range(900)]
    actual = defaultdict(set)
    for row in collect_rows(
        graph.connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    ):
        actual[str(row["component"])].add(row["node"])
    assert sorted(actual.values(), key=min) == sorted(
        find_connected_components(edges), key=min
    )


@pytest.mark.parametrize("iterations", [0, 1, 2, 7])
def test_page_rank_with_sharded_hubs_matches_reference(spark, monkeypatch, iterations):
    monkeypatch.setattr(graph, "NEIGHBOURS_PER_SHARD", 3)
    edges = [(even, even + step) for even in range(2, 40, 2) for step in (-1, 1)]
    edges += [(0, odd) for odd in range(21, 90, 2)] * 2 + [
        (even, 1) for even in range(30, 70, 2)
    ]
    actual = graph.page_rank(
        spark.createDataFrame(edges, "a bigint, b bigint"), iterations
    )
    assert_rows(actual, compute_page_rank(edges, iterations))
