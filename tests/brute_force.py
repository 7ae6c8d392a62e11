"""Brute-force reference implementations for computations that SQL cannot express."""

import re
from collections import defaultdict, namedtuple
from collections.abc import Iterable, Mapping, Sequence
from html.parser import HTMLParser

import numpy as np

Sighting = namedtuple("Sighting", "fetched_at site_url page_id")


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def download_links(html: str | None) -> list[str]:
    """Extract a page's CSV download links with the standard library's HTML parser."""
    links = []

    class DownloadLinkParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            first_attr_values = dict(reversed(attrs))
            href = first_attr_values.get("href") or ""
            if tag == "a" and first_attr_values.get("data-ga-event") == "download":
                links.extend([href] if href.lower().endswith("csv") else [])

    DownloadLinkParser().feed(html or "")
    return links


def find_link_occurrences(pages: Iterable[tuple]) -> dict[str, list[Sighting]]:
    """Return all links to monthly files on active hosts, grouped by file name."""
    occurrences_by_file = defaultdict(list)
    for page_id, fetched_at, html in pages:
        for href in download_links(html):
            url_match = re.fullmatch(r"(?ais)(http.*/)(T\d{6}[^/]+\.csv)", href)
            if url_match and "datagov.ic." not in url_match[1]:
                occurrences_by_file[url_match[2]].append(
                    Sighting(fetched_at, url_match[1], page_id)
                )
    return occurrences_by_file


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_by_node = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += neighbours[node]
    return component_by_node


def _build_adjacency_matrix(
    edges: Mapping[tuple, int], fill_value: float
) -> tuple[list, np.ndarray]:
    nodes = sorted({node for pair in edges for node in pair})
    matrix = [[edges.get((src, dst), fill_value) for dst in nodes] for src in nodes]
    return nodes, np.array(matrix, float).reshape(len(nodes), len(nodes))


def compute_pagerank(weights: Mapping[tuple, int], damping: float) -> dict:
    """Compute PageRank by solving the linear system for the stationary distribution."""
    nodes, transitions = _build_adjacency_matrix(weights, 0)
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, (scores / scores.sum()).tolist(), strict=True))


def compute_shortest_paths(costs: Mapping[tuple, int]) -> list[tuple]:
    """Return (src, dst, cost, hops) using Floyd-Warshall, encoding hops in each distance's low digits."""
    nodes, distances = _build_adjacency_matrix(costs, np.inf)
    distances = distances * 10_000 + 1
    for via in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    return [
        (nodes[src], nodes[dst], *divmod(int(distances[src, dst]), 10_000))
        for src, dst in np.argwhere(np.isfinite(distances))
        if src != dst
    ]


def compute_cell_coverage(
    rings: Sequence[tuple[bool, np.ndarray]], grid_size: int
) -> list[float]:
    """Compute the covered fraction of each grid cell by integrating the area under every edge.

    `rings` is a sequence of (is_hole, vertices) pairs.
    """
    points = np.concatenate([ring for _, ring in rings])
    if not np.ptp(points, axis=0).all():
        return []
    column = np.arange(grid_size)
    row = np.arange(grid_size)[:, None]
    coverage = np.zeros((grid_size, grid_size))
    for is_hole, ring in rings:
        scaled = (ring - points.min(axis=0)) / np.ptp(points, axis=0) * grid_size
        edges = np.hstack([scaled[:-1], scaled[1:]])
        x1, y1, x2, y2 = edges[edges[:, 0] != edges[:, 2]].T[:, :, None, None]
        start, end = np.clip(x1, column, column + 1), np.clip(x2, column, column + 1)
        heights = [y1 + (x - x1) / (x2 - x1) * (y2 - y1) - row for x in (start, end)]
        low = np.minimum(*heights)
        high = np.maximum(*heights)
        clipped_low = np.clip(low, 0, 1)
        clipped_high = np.clip(high, 0, 1)
        span_above_cell = np.maximum(high, 1) - np.maximum(low, 1)
        integral = (clipped_high - clipped_low) * (
            clipped_high + clipped_low
        ) / 2 + span_above_cell
        mean_height = np.divide(
            integral, high - low, out=clipped_low.copy(), where=high > low
        )
        coverage += (-1 if is_hole else 1) * np.abs(
            ((end - start) * mean_height).sum(axis=0)
        )
    return coverage.ravel().tolist()


def assert_kmeans_converged(
    clusters: Sequence, points: np.ndarray, k: int, tolerance: float
):
    """Assert that the (cluster number, x, y, count, squared error) rows are a k-means solution for `points`."""
    assert [cluster[0] for cluster in clusters] == list(range(1, len(clusters) + 1))
    centroids = [tuple(cluster[1:3]) for cluster in clusters]
    assert centroids == sorted(set(centroids))
    assert len(centroids) == min(k, len(np.unique(points, axis=0)))
    if not centroids:
        return
    squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    for index, (_, x, y, count, squared_error) in enumerate(clusters):
        in_cluster = squared_distances.argmin(axis=1) == index
        assert in_cluster.sum() == count > 0
        assert np.isclose(squared_distances[in_cluster, index].sum(), squared_error)
        assert np.hypot(*(points[in_cluster].mean(axis=0) - (x, y))) <= tolerance
