"""Brute-force reference implementations used to verify the distributed algorithms."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping


def normalize_text(text: str | None) -> str:
    return re.sub(r"\s+", " ", (text or "").lower(), flags=re.ASCII).strip(" ")


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def pagerank(nodes: Iterable, weights: Mapping[tuple, int], iterations: int) -> dict:
    nodes, out_weights = list(nodes), Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(
            score for node, score in scores.items() if not out_weights[node]
        ) / len(nodes)
        incoming_mass = dict.fromkeys(nodes, dangling_share)
        for (source, target), weight in weights.items():
            incoming_mass[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * mass
            for node, mass in incoming_mass.items()
        }
    return scores


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def pairwise_roc_auc(positives: list[float], negatives: list[float]) -> float:
    """Return the area under the ROC curve, counting each tied pair as 0.5."""
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )
