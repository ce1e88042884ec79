"""Brute-force reference implementations of the algorithms, on Python edge lists."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from hopwright.sources.tables_sql import LINK_GRAPH
from tests.compare import run_sql


def load_link_graph(data_dir):
    """Return the sorted article ids and the links between them."""
    ids = [
        row[0]
        for row in run_sql(f"WITH {LINK_GRAPH} SELECT id FROM vertices", data_dir)[1]
    ]
    return sorted(ids), run_sql(f"WITH {LINK_GRAPH} FROM links", data_dir)[1]


def get_endpoints(edges):
    return sorted({endpoint for edge in edges for endpoint in edge[:2]})


def build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for src, dst, *_ in edges:
        adjacency[src].add(dst)
    return adjacency


def build_undirected_adjacency(edges):
    """Return each vertex's neighbours, ignoring direction, duplicate edges and self-loops."""
    non_loop_edges = [edge[:2] for edge in edges if edge[0] != edge[1]]
    return build_adjacency_list(
        [*non_loop_edges, *(edge[::-1] for edge in non_loop_edges)]
    )


def bfs_distances(adjacency, source):
    """Return the hop count from `source` to each reachable vertex, ordered by distance."""
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for target in adjacency[vertex]:
            if target not in distances:
                distances[target] = distances[vertex] + 1
                queue.append(target)
    return distances


def routes(arcs, source):
    """The smallest `(cost, hops, path)` per reached vertex; there must be no negative cycle."""
    best, changed = {source: (0, 0, [source])}, True
    while changed:
        changed = False
        for src, dst, weight in arcs:
            if src in best:
                cost, hops, path = best[src]
                candidate = (cost + weight, hops + 1, [*path, dst])
                if dst not in best or candidate < best[dst]:
                    best[dst], changed = candidate, True
    return best


def find_negative_cycle_reachable(arcs):
    """The vertices that a negative cycle reaches."""
    cost = dict.fromkeys(get_endpoints(arcs), 0)
    for _ in range(len(cost)):
        for src, dst, weight in arcs:
            cost[dst] = min(cost[dst], cost[src] + weight)
    relaxable = {dst for src, dst, weight in arcs if cost[src] + weight < cost[dst]}
    adjacency = build_adjacency_list(arcs)
    return {vertex for start in relaxable for vertex in bfs_distances(adjacency, start)}


def transition_matrix(ids, edges):
    """Return the row-normalized transition matrix, indexed by `[src, dst]`."""
    index = {vertex: position for position, vertex in enumerate(ids)}
    counts = np.zeros((len(ids), len(ids)))
    for src, dst, *_ in edges:
        counts[index[src], index[dst]] += 1
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def exact_pagerank(ids, edges, reset_prob=0.1):
    """Compute PageRank by solving its linear system."""
    system = np.eye(len(ids)) - (1 - reset_prob) * transition_matrix(ids, edges).T
    ranks = np.linalg.solve(system, np.full(len(ids), reset_prob))
    return dict(zip(ids, ranks / ranks.mean()))


def personalized_pagerank(ids, edges, reset_prob=0.5, iterations=10):
    """Return the positive personalized ranks for all sources, keyed by `(source, id)`."""
    transitions, ranks = transition_matrix(ids, edges), np.eye(len(ids))
    for _ in range(iterations):
        ranks = reset_prob * np.eye(len(ids)) + (1 - reset_prob) * ranks @ transitions
    ranks /= ranks.sum(axis=1, keepdims=True)
    return {
        (ids[row], ids[column]): ranks[row, column]
        for row, column in zip(*ranks.nonzero())
    }


def strong_components(ids, edges):
    """Return each vertex's strongly connected component as `(component, size, is_trap)`."""
    adjacency = build_adjacency_list(edges)
    reachable = {vertex: set(bfs_distances(adjacency, vertex)) for vertex in ids}
    result = {}
    for vertex in ids:
        members = {other for other in reachable[vertex] if vertex in reachable[other]}
        is_trap = members == reachable[vertex] and bool(adjacency[vertex])
        result[vertex] = (min(members), len(members), is_trap)
    return result


def betweenness_centrality(ids, edges):
    """Compute exact betweenness centrality with Brandes' algorithm."""
    adjacency = build_adjacency_list(edges)
    scores = dict.fromkeys(ids, 0.0)
    for source in ids:
        depth = bfs_distances(adjacency, source)
        successors = {
            v: [w for w in adjacency[v] if depth[w] == depth[v] + 1] for v in depth
        }
        n_paths, dependency = Counter({source: 1}), {}
        for vertex in depth:
            for target in successors[vertex]:
                n_paths[target] += n_paths[vertex]
        for v in reversed(depth):
            dependency[v] = sum(
                n_paths[v] / n_paths[w] * (1 + dependency[w]) for w in successors[v]
            )
            if v != source:
                scores[v] += dependency[v] / (len(ids) * (len(ids) - 1))
    return scores


def recommend_by_common_neighbours(edges, k):
    """Yield `(id, position, candidate, n_common)` for each vertex's top `k` non-neighbours."""
    adjacency = build_undirected_adjacency(edges)
    for vertex, neighbours in adjacency.items():
        n_common = Counter(
            other
            for neighbour in neighbours
            for other in adjacency[neighbour] - neighbours - {vertex}
        )
        top_k = sorted(n_common, key=lambda other: (-n_common[other], other))[:k]
        yield from (
            (vertex, position, other, n_common[other])
            for position, other in enumerate(top_k, 1)
        )


def core_numbers(ids, edges):
    """Compute core numbers by repeatedly removing a minimum-degree vertex."""
    neighbours = build_undirected_adjacency(edges)
    remaining, cores, core = set(ids), {}, 0
    while remaining:
        degree, vertex = min((len(neighbours[v] & remaining), v) for v in remaining)
        cores[vertex] = core = max(core, degree)
        remaining.remove(vertex)
    return cores
