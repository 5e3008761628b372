"""Brute-force reference implementations of the algorithms, in plain Python."""

from collections import defaultdict
from difflib import SequenceMatcher
from functools import cache

from tests.support import records


def unquoted(text):
    return text and text.replace('"', "").replace("'", "")


def neighbours(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def hop_distances(adjacency, start, without=()):
    """Return the BFS distance from `start` to each reachable vertex, excluding the edge `without`."""
    distances, queue = {start: 0}, [start]
    for vertex in queue:
        for neighbour in adjacency[vertex]:
            if neighbour not in distances and {vertex, neighbour} != set(without):
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


def groups(edges):
    """Return the connected components as sets, ordered by minimum member."""
    adjacency = neighbours(edges)
    components = []
    visited = set()
    for vertex in sorted(adjacency):
        if vertex not in visited:
            components.append(set(hop_distances(adjacency, vertex)))
            visited |= components[-1]
    return components


def merge(old, new):
    """Merge overlapping sets from two id-to-members dicts, keying each merged set by its minimum id."""
    sets = {**old, **new}
    overlaps = [(a, b) for a in old for b in new if old[a] & new[b]] + [
        (a, a) for a in sets
    ]
    return {
        min(ids): set().union(*(sets[set_id] for set_id in ids))
        for ids in groups(overlaps)
    }


@cache
def similarity(name, candidate):
    return SequenceMatcher(None, candidate, name, autojunk=False).ratio()


def find_closest_matches(name, candidates, limit, cutoff):
    """Return up to `limit` (similarity, candidate) pairs that score at least `cutoff`, highest first."""
    scored = ((similarity(name, candidate), candidate) for candidate in candidates)
    return sorted((pair for pair in scored if pair[0] >= cutoff), reverse=True)[:limit]


def cluster_greedily(names, max_size, cutoff):
    """Cluster names greedily in sorted order, and return the non-singleton clusters in creation order."""
    unassigned, clusters = set(names), []
    for name in sorted(names):
        if name in unassigned:
            clusters.append(
                {
                    candidate
                    for _, candidate in find_closest_matches(
                        name, unassigned, max_size, cutoff
                    )
                }
            )
            unassigned -= clusters[-1]
    return [cluster for cluster in clusters if len(cluster) > 1]


def dictionary_names(data):
    return {unquoted(row.crawled_name) for row in records(data, "crawled_brands")} - {
        None
    }


def unmatched_names(data):
    return dictionary_names(data) - {
        row.crawled_name for row in records(data, "brand_master") if row.source == "BC"
    }


def stored_clusters(data, source="BC"):
    clusters = defaultdict(set)
    for row in records(data, "brand_master"):
        if (
            row.source == source
            and (row.cluster_id or 0) > 0
            and row.crawled_name is not None
        ):
            clusters[row.cluster_id].add(row.crawled_name)
    return dict(clusters)


def standard_names(master_rows):
    """Map each curated name to its minimum standard name."""
    curated_pairs = [
        (row.crawled_name, row.standard_name)
        for row in master_rows
        if row.standard_name
    ]
    return dict(
        sorted((pair for pair in curated_pairs if pair[0] is not None), reverse=True)
    )


def min_cluster_ids(data):
    return {
        name: cluster_id
        for cluster_id, names in sorted(stored_clusters(data).items(), reverse=True)
        for name in names
    }


def max_master_id(data):
    return max([0, *(row.cluster_id or 0 for row in records(data, "brand_master"))])


def query_types(data):
    """Map names in the master table to 'U' (update) and all others to 'I' (insert)."""
    return defaultdict(
        lambda: "I", {row.crawled_name: "U" for row in records(data, "brand_master")}
    )


def match_cluster_changes(data, brand_pairs):
    """Return the (id, name) changes for a batch of brand pairs, and the dictionary names that remain unclustered."""
    names = dictionary_names(data)
    old_clusters = stored_clusters(data)
    links = [(unquoted(a), unquoted(b)) for a, b in brand_pairs]
    new_clusters = groups((a, b) for a, b in links if a != b and {a, b} <= names)
    merged = merge(old_clusters, dict(enumerate(new_clusters, max_master_id(data) + 1)))
    changes = [
        (cluster_id, name)
        for cluster_id in merged
        for name in merged[cluster_id] & names - old_clusters.get(cluster_id, set())
    ]
    return changes, names.difference(*merged.values())


def spelling_changes(data, names, last_id):
    """Return the (id, name, source) changes produced by clustering `names` by spelling."""
    clusters = cluster_greedily(names, 3, 0.6)
    existing_clusters = stored_clusters(data, "SC").values()
    new_clusters = enumerate(
        (cluster for cluster in clusters if cluster not in existing_clusters),
        last_id + 1,
    )
    clustered = [
        (cluster_id, name, "SC")
        for cluster_id, cluster in new_clusters
        for name in cluster
    ]
    return clustered + [(-1, name, "UC") for name in names.difference(*clusters)]
