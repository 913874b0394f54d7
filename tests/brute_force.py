"""Brute-force reference implementations of network-wide metrics, for small graphs."""

from collections import Counter, defaultdict

import numpy as np

Graph = dict[int, set[int]]


def clean_link_set(links) -> set[tuple[int, int]]:
    return {(a, b) for a, b in links if a is not None and b is not None and a != b}


def build_friend_graph(links) -> Graph:
    valid_links = clean_link_set(links)
    graph = defaultdict(set)
    for a, b in valid_links:
        if (b, a) in valid_links:
            graph[a].add(b)
    return dict(graph)


def list_edges(graph: Graph) -> list[tuple[int, int]]:
    return [(a, b) for a in graph for b in graph[a] if a < b]


def among(graph: Graph, users) -> Graph:
    return {user: graph[user] & set(users) for user in users}


def compute_distances(graph: Graph, source: int) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for user in queue:
        for friend in graph[user].difference(distances):
            distances[friend] = distances[user] + 1
            queue.append(friend)
    return distances


def find_components(graph: Graph) -> list[set[int]]:
    unvisited, components = set(graph), []
    while unvisited:
        components.append(set(compute_distances(graph, next(iter(unvisited)))))
        unvisited -= components[-1]
    return components


def compute_core_numbers(graph: Graph) -> dict[int, int]:
    cores, k = {}, 0
    while graph:
        low_degree_users = {user for user in graph if len(graph[user]) <= k}
        cores |= dict.fromkeys(low_degree_users, k)
        graph, k = among(graph, graph.keys() - low_degree_users), k + (
            not low_degree_users
        )
    return cores


def compute_truss(graph: Graph, min_support: int) -> set[tuple[int, int, int]]:
    while True:
        supported_edges = [
            (a, b)
            for a, b in list_edges(graph)
            if len(graph[a] & graph[b]) >= min_support
        ]
        if len(supported_edges) == len(list_edges(graph)):
            return {(a, b, len(graph[a] & graph[b])) for a, b in supported_edges}
        graph = build_friend_graph(
            supported_edges + [(b, a) for a, b in supported_edges]
        )


def find_maximal_cliques(graph: Graph) -> list[tuple[int, ...]]:
    cliques, maximal = [(user,) for user in graph], []
    for clique in cliques:
        common_neighbors = set.intersection(*(graph[member] for member in clique))
        cliques += [(*clique, user) for user in common_neighbors if user > clique[-1]]
        if not common_neighbors:
            maximal.append(clique)
    return maximal


def compute_page_rank(links) -> dict[int, float]:
    valid_links = clean_link_set(links)
    user_index = {
        user: i
        for i, user in enumerate({user for link in valid_links for user in link})
    }
    num_users = len(user_index)
    out_degrees = Counter(a for a, _ in valid_links)
    transition_matrix = np.zeros((num_users, num_users))
    for a, b in valid_links:
        transition_matrix[user_index[b], user_index[a]] = 1 / out_degrees[a]
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / num_users
    return dict(
        zip(
            user_index,
            np.linalg.solve(
                np.eye(num_users) - 0.85 * transition_matrix,
                np.full(num_users, 0.15 / num_users),
            ),
        )
    )


def trust(graph: Graph, trusted_users: set[int]) -> dict[int, float]:
    scores = seed_scores = {
        user: (user in trusted_users) / max(len(trusted_users), 1) for user in graph
    }
    for _ in range(20):
        scores = {
            u: 0.15 * seed_scores[u]
            + 0.85 * sum(scores[f] / len(graph[f]) for f in graph[u])
            for u in graph
        }
    return scores


def propagate_labels(graph: Graph) -> dict[int, int]:
    labels = {user: user for user in graph}
    for _ in range(10):
        votes = {
            user: Counter(labels[voter] for voter in graph[user] | {user})
            for user in graph
        }
        labels = {
            user: max((count, label) for label, count in votes[user].items())[1]
            for user in graph
        }
    return labels


def compute_modularity(graph: Graph, labels: dict[int, int]) -> float:
    num_edges = len(list_edges(graph))
    volumes = Counter()
    for user in graph:
        volumes[labels[user]] += len(graph[user])
    num_internal_edges = sum(labels[a] == labels[b] for a, b in list_edges(graph))
    return num_internal_edges / num_edges - sum(
        (volume / (2 * num_edges)) ** 2 for volume in volumes.values()
    )


def betweenness(graph: Graph) -> dict[int, float]:
    users = list(graph)
    hops = np.full((len(users),) * 2, np.nan)
    path_counts = np.ones((len(users),) * 2)
    for row, source in enumerate(users):
        distances, counts = compute_distances(graph, source), {}
        for user, distance in distances.items():
            counts[user] = (
                sum(counts[f] for f in graph[user] if distances[f] < distance) or 1
            )
        hops[row] = [distances.get(user, np.nan) for user in users]
        path_counts[row] = [counts.get(user, 1) for user in users]
    np.fill_diagonal(hops, np.nan)
    return {
        user: (
            (hops[v][:, None] + hops[v] == hops)
            * np.outer(path_counts[v], path_counts[v])
            / path_counts
        ).sum()
        / 2
        for v, user in enumerate(users)
    }


def compute_betweenness_by_source(graph: Graph) -> dict[int, float]:
    """Compute betweenness centrality for larger graphs by summing per-source dependencies (Brandes' algorithm)."""
    user_index = {user: i for i, user in enumerate(graph)}
    centrality = np.zeros(len(graph))
    edges = np.array(
        [
            (user_index[user], user_index[friend])
            for user in graph
            for friend in graph[user]
        ]
    ).T
    for source in range(len(graph)):
        path_counts = np.zeros(len(graph))
        dependencies = np.zeros(len(graph))
        path_counts[source], levels, (src, dst) = 1, [], edges
        while (frontier_mask := (path_counts[src] > 0) & (path_counts[dst] == 0)).any():
            levels.append((src[frontier_mask], dst[frontier_mask]))
            np.add.at(path_counts, dst[frontier_mask], path_counts[src[frontier_mask]])
            src = src[path_counts[dst] == 0]
            dst = dst[path_counts[dst] == 0]
        for src, dst in reversed(levels[1:]):
            np.add.at(
                dependencies,
                src,
                path_counts[src] / path_counts[dst] * (1 + dependencies[dst]),
            )
        centrality += dependencies / 2
    return dict(zip(graph, centrality))


def compute_suggestions(
    graph: Graph, count: int = 10, min_common: int = 2, users=None
) -> list[tuple[int, int, int, int]]:
    rows = []
    for user in users or graph:
        common_counts = Counter(
            candidate
            for friend in graph[user]
            for candidate in graph[friend] - graph[user] - {user}
        )
        top_candidates = sorted(
            (-common_count, candidate)
            for candidate, common_count in common_counts.items()
            if common_count >= min_common
        )[:count]
        rows += [
            (user, rank, candidate, -negated_count)
            for rank, (negated_count, candidate) in enumerate(top_candidates, 1)
        ]
    return rows


def compute_roc_auc(labels, scores) -> float:
    labels = np.array(labels, bool)
    scores = np.array(scores, float)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
