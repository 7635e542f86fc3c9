"""Naive single-machine reference implementations of the graph algorithms. Links are ``(src, dst)`` tuples."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def get_pages(links):
    return sorted({page for link in links for page in link})


def to_simple_graph(links):
    return sorted({(src, dst) for src, dst in links if src != dst})


def reverse_links(links):
    return [(dst, src) for src, dst in links]


def build_adjacency(links):
    adjacency = defaultdict(list)
    for src, dst in links:
        adjacency[src].append(dst)
    return adjacency


def build_neighbor_sets(links):
    return {
        page: set(dsts)
        for page, dsts in build_adjacency(
            to_simple_graph([*links, *reverse_links(links)])
        ).items()
    }


def bfs_distances(adjacency, sources):
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for page in queue:
        for neighbor in adjacency.get(page, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[page] + 1
                queue.append(neighbor)
    return distances


def compute_line_ranks(lines, damping=None, iterations=25):
    """Compute PageRank over ``(src, dsts)`` lines: ideal (undamped) by default, or with taxation given ``damping``."""
    pages = {page for src, dsts in lines for page in (src, *dsts)}
    ranks = {
        src: count / len(lines)
        for src, count in Counter(src for src, _ in lines).items()
    }
    for _ in range(iterations):
        contributions = defaultdict(float)
        for src, dsts in lines:
            for dst in dsts if src in ranks else ():
                contributions[dst] += ranks[src] / len(dsts)
        if damping is None:
            ranks = dict(contributions)
        else:
            ranks = {
                page: damping * contributions[page] + (1 - damping) / len(lines)
                for page in pages
            }
    return ranks


def compute_link_ranks(links, iterations=25):
    return compute_line_ranks(list(build_adjacency(links).items()), 0.85, iterations)


class RandomWalk:
    """A random walk that follows a uniformly chosen out-link at each step, on vectors aligned with ``pages``."""

    def __init__(self, links):
        self.pages = np.array(get_pages(links))
        self.src, self.dst = np.searchsorted(self.pages, np.array(links)).T
        self.out_degree = np.bincount(self.src, minlength=len(self.pages))

    def step(self, mass):
        return np.bincount(
            self.dst, mass[self.src] / self.out_degree[self.src], len(self.pages)
        )

    def by_page(self, values):
        return dict(zip(self.pages.tolist(), values.tolist(), strict=True))


def compute_normalized_ranks(links):
    walk = RandomWalk(links)
    ranks = np.full(len(walk.pages), 1 / len(walk.pages))
    for _ in range(300):
        ranks = 0.85 * (
            walk.step(ranks) + ranks[walk.out_degree == 0].sum() / len(ranks)
        ) + 0.15 / len(ranks)
    return walk.by_page(ranks)


def compute_stopping_probabilities(walk, source):
    active_mass = (walk.pages == source).astype(float)
    stopped_mass = np.zeros_like(active_mass)
    for _ in range(50):
        stopped_mass = stopped_mass + 0.15 * active_mass
        active_mass = 0.85 * walk.step(active_mass)
    return walk.by_page(stopped_mass)


def compute_dead_end_ranks(links):
    """Return each page's dead-end removal wave (None if never removed) and its rank."""
    adjacency, remaining, waves = build_adjacency(links), set(get_pages(links)), []
    while dead_ends := {
        page for page in remaining if remaining.isdisjoint(adjacency[page])
    }:
        waves.append(dead_ends)
        remaining -= dead_ends
    ranks = compute_line_ranks(
        [
            (page, [dst for dst in adjacency[page] if dst in remaining])
            for page in remaining
        ],
        1.0,
    )
    predecessors = build_adjacency(reverse_links(links))
    for wave in reversed(waves):
        ranks |= {
            page: sum(ranks[src] / len(adjacency[src]) for src in predecessors[page])
            for page in wave
        }
    wave_by_page = {
        page: number for number, wave in enumerate(waves, 1) for page in wave
    }
    return {page: (wave_by_page.get(page), rank) for page, rank in ranks.items()}


def weak_components(links):
    neighbors = build_neighbor_sets(links)
    components = {}
    for page in get_pages(links):
        if page not in components:
            components |= dict.fromkeys(bfs_distances(neighbors, [page]), page)
    return components


def find_strong_components(links):
    """Map each page to the lowest page id in its strongly connected component."""
    forward = build_adjacency(links)
    backward = build_adjacency(reverse_links(links))
    components = {}
    for page in get_pages(links):
        if page not in components:
            for member in (
                bfs_distances(forward, [page]).keys()
                & bfs_distances(backward, [page]).keys()
            ):
                components[member] = page
                forward[member] = backward[member] = ()
    return components


def classify_bow_tie_regions(links):
    links = to_simple_graph(links)
    components = find_strong_components(links)
    sizes = Counter(components.values())
    core_id = min(sizes, key=lambda component: (-sizes[component], component))
    forward = build_adjacency(links)
    backward = build_adjacency(reverse_links(links))
    upstream = bfs_distances(backward, [core_id]).keys()
    downstream = bfs_distances(forward, [core_id]).keys()
    regions = {
        "core": upstream & downstream,
        "in": upstream,
        "out": downstream,
        "tube": bfs_distances(forward, upstream - downstream).keys()
        & bfs_distances(backward, downstream - upstream).keys(),
        "tendril": bfs_distances(build_neighbor_sets(links), [core_id]),
        "disconnected": components,
    }
    return {
        page: next(name for name, members in regions.items() if page in members)
        for page in components
    }


def spider_traps(lines):
    """Return the page count, incoming link count and total ideal rank of each spider trap, keyed by trap id."""
    links = [(src, dst) for src, dsts in lines for dst in dsts]
    components = find_strong_components(links)
    ranks = compute_line_ranks(lines)
    cross_links = [
        (components[src], components[dst])
        for src, dst in links
        if components[src] != components[dst]
    ]
    in_degrees = Counter(dst for _, dst in cross_links)
    members = build_adjacency(reverse_links(components.items()))
    traps = {components[src] for src, _ in links} - {src for src, _ in cross_links}
    return {
        trap: (
            len(members[trap]),
            in_degrees[trap],
            sum(ranks.get(page, 0) for page in members[trap]),
        )
        for trap in traps
    }


def compute_core_numbers(links):
    neighbors, core_numbers, k = build_neighbor_sets(links), {}, 1
    while neighbors:
        low_degree_pages = [
            page for page, adjacent in neighbors.items() if len(adjacent) <= k
        ]
        for page in low_degree_pages:
            core_numbers[page] = k
            for neighbor in neighbors.pop(page):
                neighbors[neighbor].discard(page)
        k += not low_degree_pages
    return core_numbers


def supporters(links):
    """For each page, count the other pages that reach it within 0, 1, 2, ... hops, until convergence."""
    bitsets = {
        page: 1 << index for index, page in enumerate(get_pages(to_simple_graph(links)))
    }
    counts, previous = [], None
    while bitsets != previous:
        counts.append(
            {page: bitset.bit_count() - 1 for page, bitset in bitsets.items()}
        )
        previous = dict(bitsets)
        for src, dst in to_simple_graph(links):
            bitsets[dst] |= previous[src]
    return counts


def betweenness(links):
    adjacency = build_adjacency(to_simple_graph(links))
    pages = get_pages(to_simple_graph(links))
    centrality = dict.fromkeys(pages, 0.0)
    for source in pages:
        distances, path_counts, dependencies = (
            bfs_distances(adjacency, [source]),
            Counter({source: 1}),
            Counter(),
        )
        path_links = [
            (src, dst)
            for src in distances
            for dst in adjacency[src]
            if distances[dst] == distances[src] + 1
        ]
        for src, dst in path_links:
            path_counts[dst] += path_counts[src]
        for src, dst in reversed(path_links):
            dependencies[src] += (
                path_counts[src] / path_counts[dst] * (1 + dependencies[dst])
            )
        for page in dependencies.keys() - {source}:
            centrality[page] += dependencies[page] / (len(pages) * (len(pages) - 1))
    return centrality


def compute_pairwise_overlaps(sets):
    """Yield ``(a, b, overlap, jaccard)`` for every pair of keys, lower key first."""
    for a, b in combinations(sorted(sets), 2):
        overlap = len(set(sets[a]) & set(sets[b]))
        yield a, b, overlap, overlap / (len(sets[a]) + len(sets[b]) - overlap)


def compute_modularity(links, communities):
    neighbors = build_neighbor_sets(links)
    volumes = Counter()
    for page, adjacent in neighbors.items():
        volumes[communities[page]] += len(adjacent)
    internal_degree = sum(
        communities[src] == communities[dst]
        for src, dsts in neighbors.items()
        for dst in dsts
    )
    return internal_degree / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
