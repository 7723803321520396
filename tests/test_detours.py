"""Ways round closed links against a plain shortest-path search."""

import heapq
import random

import pytest

from roadwatch.operators import detours as D

LINKS = "link_id bigint, from_monitor string, to_monitor string, length_m int"


def plain_detours(links):
    edges = {}
    for _, a, b, length in links:
        if length and length > 0 and a != b:
            edges[a, b] = min(length, edges.get((a, b), length))
    found = set()
    for (start, end), length in edges.items():
        queue, done = [(0, start)], {}
        while queue:
            metres, node = heapq.heappop(queue)
            if node not in done:
                done[node] = metres
                for (a, b), more in edges.items():
                    if a == node and (a, b) != (start, end):
                        heapq.heappush(queue, (metres + more, b))
        found.add((start, end, length, done.get(end)))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_detours_match_plain_search(spark, seed):
    # Made-up networks: a grid with one-way streets, dead ends, double links, loops and unknown lengths.
    rng, links = random.Random(seed), []
    for x in range(5):
        for y in range(4):
            for a, b in ((f"{x}{y}", f"{x + 1}{y}"), (f"{x}{y}", f"{x}{y + 1}")):
                links += [(a, b, rng.randint(1, 900))] * (rng.random() < 0.8) + [(b, a, rng.choice([5, 5, 700, None, 0, -3]))] * (rng.random() < 0.7)
    links += [(a, b, rng.randint(1, 2000)) for a, b, _ in links[:6]] + [("00", "00", 4), ("out", "way", 7), ("way", "out", 7), ("00", "end", 7)]
    links = [(i, *link) for i, link in enumerate(links)]
    found = {tuple(r) for r in D.closure_detours(spark.createDataFrame(links, LINKS)).collect()}
    assert found == plain_detours(links) and any(r[3] is None for r in found)


def test_extra_distance_of_observed_traffic(spark):
    # Made-up triangle with one long side.
    links = spark.createDataFrame([(1, "A", "B", 1000), (2, "A", "C", 200), (3, "C", "B", 300)], LINKS)
    driven = spark.createDataFrame([("A", "B", 7), ("A", "C", 2), ("B", "A", 9)], "from_monitor string, to_monitor string, transitions bigint")
    found = {(r.from_monitor, r.to_monitor): (r.detour_m, r.transitions, r.extra_km) for r in D.road_closure_detours(links, driven).collect()}
    assert found == {("A", "B"): (500, 7, -3.5), ("A", "C"): (None, 2, None), ("C", "B"): (None, 0, None)}
    assert D.road_closure_detours(links.limit(0), driven).count() == 0
