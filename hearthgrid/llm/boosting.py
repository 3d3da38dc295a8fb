"""Gradient-boosted decision trees that are fitted on a bounded sample and applied as a built-in expression."""

import json
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, exp, from_json, lit

from hearthgrid.llm.arrays import let
from hearthgrid.llm.training import sigmoid

TREE_DEPTH = 4
NUM_INTERNAL_NODES = 2**TREE_DEPTH - 1
LEARNING_RATE = 0.3
# Added to the curvature of every leaf, which shrinks the values of those with few examples.
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Tree:
    """A full binary tree in heap order. A row goes right at a branch if its feature exceeds the threshold."""

    features: list[int]
    thresholds: list[float]
    leaves: list[float]

    def values(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), int)
        for _ in range(TREE_DEPTH):
            tested = rows[np.arange(len(rows)), np.take(self.features, node)]
            node = 2 * node + 1 + (tested > np.take(self.thresholds, node))
        return np.take(self.leaves, node - NUM_INTERNAL_NODES)


@dataclass(frozen=True)
class BoostedTrees:
    """The probability of a row is the logistic function of `slope` times the sum of its leaves, plus `shift`."""

    trees: list[Tree]
    slope: float = 1.0
    shift: float = 0.0

    def _margins(self, rows: np.ndarray) -> np.ndarray:
        return sum((tree.values(rows) for tree in self.trees), np.zeros(len(rows)))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self._margins(rows) + self.shift)

    def calibrated(self, rows: np.ndarray, labels: np.ndarray) -> Self:
        """Refit slope and shift on rows that the trees have not seen, against softened labels (Platt, 1999)."""
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.column_stack([self._margins(rows), np.ones(len(rows))])
        line = np.zeros(2)
        for _ in range(25):
            fitted = sigmoid(inputs @ line)
            curvature = inputs.T * (
                fitted * (1 - fitted)
            ) @ inputs + L2_REGULARIZATION * np.eye(2)
            line -= np.linalg.solve(curvature, inputs.T @ (fitted - targets))
        return replace(self, slope=float(line[0]), shift=float(line[1]))

    def probability(self, features: Column) -> Column:
        """The same as `probabilities`, for a column of feature arrays. The trees become one constant of the plan."""
        schema = "array<struct<features: array<int>, thresholds: array<double>, leaves: array<double>>>"
        trees = from_json(
            lit(json.dumps([asdict(tree) for tree in self.trees])), schema
        )

        def leaf(tree: Column, row: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (row[tree["features"][node]] > tree["thresholds"][node]).cast(
                        "int"
                    )
                )

            return tree["leaves"][
                aggregate(array_repeat(lit(0), TREE_DEPTH), lit(0), descend)
                - NUM_INTERNAL_NODES
            ]

        margin = let(
            features,
            lambda row: aggregate(
                trees, lit(0.0), lambda total, tree: total + leaf(tree, row)
            ),
        )
        return 1 / (1 + exp(-(self.slope * margin + self.shift)))


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 60
) -> BoostedTrees:
    """Minimise the logistic loss by Newton steps, one tree at a time, growing each level by level."""
    splits = [
        (feature, float(value))
        for feature in range(rows.shape[1])
        for value in _candidate_thresholds(rows[:, feature])
    ]
    goes_right = np.column_stack(
        [rows[:, feature] > value for feature, value in splits]
    ).astype(float)
    margins, grown = np.zeros(len(rows)), []
    for _ in range(trees):
        fitted = sigmoid(margins)
        moments, node, chosen = (
            np.stack([labels - fitted, fitted * (1 - fitted)]),
            np.zeros(len(rows), int),
            [],
        )
        for level in range(TREE_DEPTH):
            by_node = moments[:, None] * (node == np.arange(2**level)[:, None])
            right = by_node @ goes_right
            left = by_node.sum(axis=2, keepdims=True) - right
            best = sum(
                error**2 / (curvature + L2_REGULARIZATION)
                for error, curvature in (left, right)
            ).argmax(axis=1)
            chosen += [splits[split] for split in best]
            node = 2 * node + goes_right[np.arange(len(rows)), best[node]].astype(int)
        error, curvature = (
            np.bincount(node, moment, NUM_INTERNAL_NODES + 1) for moment in moments
        )
        leaves = LEARNING_RATE * error / (curvature + L2_REGULARIZATION)
        margins += leaves[node]
        grown.append(
            Tree(
                [feature for feature, _ in chosen],
                [value for _, value in chosen],
                leaves.tolist(),
            )
        )
    return BoostedTrees(grown)


def _candidate_thresholds(values: np.ndarray, most: int = 32) -> np.ndarray:
    distinct = np.unique(values)
    return distinct[:: -(-len(distinct) // most)]
