"""Brute-force reference implementation of tree building and pruning in plain Python."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence

from coppice import ProfileSettings
from tests.awkward import text

Parents = Mapping[Hashable, Hashable | None]


def groups(
    rows: Iterable[dict], features: Sequence[str], min_size: int
) -> dict[tuple, list[dict]]:
    """Group rows by node path, keeping the root and nodes with at least ``min_size`` rows."""
    rows_by_path = defaultdict(list, {(): []})
    for row in rows:
        path = tuple(text(row[name]) for name in features)
        for depth in range(len(path) + 1):
            rows_by_path[path[:depth]].append(row)
    return {
        path: node_rows
        for path, node_rows in rows_by_path.items()
        if len(node_rows) >= min_size or not path
    }


def rate(rows: Iterable[dict], column: str) -> float | None:
    non_null_values = [row[column] for row in rows if row[column] is not None]
    return sum(non_null_values) / len(non_null_values) if non_null_values else None


def classify_group(rows: Sequence[dict], settings: ProfileSettings) -> str:
    hit_rate = rate(rows, settings.hit_column)
    refusal_rate = rate(rows, settings.refusal_column)
    if hit_rate is None:
        return "inbetween"
    has_low_refusal_rate = (
        refusal_rate is not None and refusal_rate <= settings.chance_max_refusal / 100
    )
    if has_low_refusal_rate and hit_rate <= settings.chance_max_hit / 100:
        return "chance"
    return "risk" if hit_rate >= settings.risk_min_hit / 100 else "inbetween"


def ancestors(node: Hashable, parents: Parents) -> list[Hashable]:
    """Return the ancestors of ``node``, nearest first."""
    result = []
    while (node := parents[node]) is not None:
        result.append(node)
    return result


def pruning_statuses(
    parents: Parents, types: Mapping[Hashable, str], min_depth: int
) -> dict[Hashable, str]:
    """Prune until no more nodes can be removed, and return the status of each node."""
    node_ancestors = {node: ancestors(node, parents) for node in parents}
    children = {node: set() for node in (None, *parents)}
    for node, parent in parents.items():
        children[parent].add(node)

    def find_prunable_nodes(node: Hashable) -> set:
        if not children[node]:
            return {node} if types[node] == "inbetween" else set()
        is_redundant = all(
            types[c] == types[node] and not children[c] for c in children[node]
        )
        return (
            set(children[node])
            if is_redundant and len(node_ancestors[node]) >= min_depth
            else set()
        )

    remaining = set(parents)
    while to_prune := next(filter(None, map(find_prunable_nodes, remaining)), None):
        remaining -= to_prune
        for node in to_prune:
            children[parents[node]].remove(node)

    leaves = {
        node
        for node in remaining
        if not children[node] and len(node_ancestors[node]) >= max(min_depth, 1)
    }
    return (
        {
            node: "neutral" if types[node] == "inbetween" else "merged"
            for node in parents
        }
        | dict.fromkeys(remaining, "shallow")
        | {node: "branch" for leaf in leaves for node in node_ancestors[leaf]}
        | dict.fromkeys(leaves, "profile")
    )


def pruning_statuses_by_path(
    types: Mapping[tuple, str], min_depth: int
) -> dict[tuple, str]:
    """Return ``pruning_statuses`` for nodes keyed by path."""
    return pruning_statuses(
        {path: path[:-1] if path else None for path in types}, types, min_depth
    )


def profiles(
    rows: Iterable[dict], settings: ProfileSettings
) -> dict[tuple, list[dict]]:
    """Return the rows of each profile, keyed by path."""
    nodes = groups(rows, settings.features, settings.min_group_size)
    types = {
        path: classify_group(node_rows, settings) for path, node_rows in nodes.items()
    } | {(): "inbetween"}
    statuses = pruning_statuses_by_path(types, settings.min_depth)
    return {
        path: node_rows
        for path, node_rows in nodes.items()
        if statuses[path] == "profile"
    }


def area_under_roc(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    pairs = list(scores_and_labels)
    positives, negatives = (
        sorted(score for score, hit in pairs if hit is label) for label in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))
