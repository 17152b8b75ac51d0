"""In-memory reference implementations of the graph algorithms under test."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from functools import cache

from tests.support import great_circle_km, open_duckdb

_cached_distance_km = cache(great_circle_km)


def build_adjacency(edges: Iterable[tuple]) -> defaultdict:
    adjacency = defaultdict(set)
    for source, dest in edges:
        adjacency[source].add(dest)
    return adjacency


def shortest_path_lengths(adjacency: dict, source) -> dict:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in adjacency.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def partition_nodes(nodes: Iterable, get_group: Callable[[int], set]) -> list[set]:
    groups, seen = [], set()
    for node in nodes:
        if node not in seen:
            groups.append(get_group(node))
            seen |= groups[-1]
    return groups


def modularity(adjacency: dict, labels: dict) -> float:
    label_pairs = [
        (labels[node], labels[neighbor])
        for node, neighbors in adjacency.items()
        for neighbor in neighbors
    ]
    volumes = Counter(label for label, _ in label_pairs)
    return sum(a == b for a, b in label_pairs) / len(label_pairs) - sum(
        (volume / len(label_pairs)) ** 2 for volume in volumes.values()
    )


def betweenness(adjacency: dict, nodes: Iterable) -> Counter:
    """Compute betweenness centrality with Brandes' algorithm, using each of ``nodes`` as a source."""
    scores = Counter()
    for source in nodes:
        distances, path_counts, dependencies, dag_edges = (
            shortest_path_lengths(adjacency, source),
            Counter([source]),
            Counter(),
            [],
        )
        for node, distance in distances.items():
            dag_edges += [
                (node, neighbor)
                for neighbor in adjacency.get(node, ())
                if distances[neighbor] > distance
            ]
        for node, neighbor in dag_edges:
            path_counts[neighbor] += path_counts[node]
        for node, neighbor in reversed(dag_edges):
            dependencies[node] += 1 / path_counts[neighbor] + dependencies[neighbor]
        scores.update(
            {
                node: value * path_counts[node]
                for node, value in dependencies.items()
                if node != source
            }
        )
    return scores


class Network:
    """An in-memory graph built from the staged tables in a data folder."""

    def __init__(self, folder: str):
        self.folder = folder
        connection = open_duckdb(folder)
        airports = connection.table("staged_airports").aggregate(
            "airport_id, min((latitude, longitude)), min(country)"
        )
        self.positions = {node: position for node, position, _ in airports.fetchall()}
        self.countries = {node: country for node, _, country in airports.fetchall()}
        routes = connection.sql(
            "SELECT airline, source_airport_id, dest_airport_id FROM staged_routes"
        ).fetchall()
        self.routes = [
            row
            for row in routes
            if row[1] != row[2] and {row[1], row[2]} <= self.positions.keys()
        ]
        self.links = Counter(row[1:] for row in self.routes)
        reversed_edges = [(dest, source) for source, dest in self.links]
        self.outgoing = build_adjacency(self.links)
        self.incoming = build_adjacency(reversed_edges)
        self.partners = build_adjacency([*self.links, *reversed_edges])
        self.linked = set(self.partners)
        self.hub = min(
            self.outgoing, key=lambda node: (-len(self.outgoing[node]), node)
        )

    def km(self, source: int, dest: int) -> float:
        return _cached_distance_km(self.positions[source], self.positions[dest])
