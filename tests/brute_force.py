"""Brute-force reference implementations of logic SQL cannot express, plus model metrics."""

from collections.abc import Hashable, Iterable

import numpy as np
import pandas as pd


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        row = [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            row.append(min(substitution_cost, prev_row[j + 1] + 1, row[-1] + 1))
        prev_row = row
    return prev_row[-1]


def itemset_counts(baskets: Iterable[set], min_count: int) -> dict[tuple, int]:
    """Return support counts for frequent itemsets of two or more items, keyed by sorted tuple."""
    counts = {}

    def extend(itemset: tuple, supporting_baskets: list[set]) -> None:
        for item in {
            x
            for basket in supporting_baskets
            for x in basket
            if not itemset or x > itemset[-1]
        }:
            matching_baskets = [
                basket for basket in supporting_baskets if item in basket
            ]
            if len(matching_baskets) >= min_count:
                counts[(*itemset, item)] = len(matching_baskets)
                extend((*itemset, item), matching_baskets)

    extend((), list(baskets))
    return {itemset: count for itemset, count in counts.items() if len(itemset) > 1}


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / negatives


def log_loss(labels: pd.Series, probabilities: pd.Series | float) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()
