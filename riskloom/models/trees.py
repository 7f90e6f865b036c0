"""Tree ensembles in the model bundle format, with vectorized scoring over Arrow batches."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from riskloom.functions.sql import array, array_literal, quoted
from riskloom.operators.frames import with_columns
from riskloom.operators.lookups import join_local_lookup
from riskloom.schemas import require_columns

Node = Mapping[str, Any]
Tree = Sequence[Node]
# Maps the index of each split node to a boolean mask of the rows that would go left.
SplitDecisions = dict[int, np.ndarray]

# Bundle documents list every category and must fit in one process's memory. Training fails above this limit.
MAX_CATEGORIES = 5_000_000
# Up to this length, searching an array literal is cheaper than a join.
MAX_INLINED_CATEGORIES = 64


def input_matrix(inputs: pa.Array, num_features: int) -> np.ndarray:
    """Convert the non-null input arrays to a matrix with one row per feature. Null and infinite values become NaN."""
    values = (
        inputs.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, num_features)
        .T.copy()
    )
    values[np.isinf(values)] = np.nan
    return values


def output_arrays(matrix: np.ndarray, inputs: pa.Array) -> pa.Array:
    """Convert the matrix columns to one array per non-null input, with null where the input was null."""
    is_valid = inputs.is_valid().to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(is_valid) * len(matrix)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel(), mask=pa.array(~is_valid))


def leaf_values(tree: Tree, decisions: SplitDecisions) -> np.ndarray:
    """Return the tree's leaf value for each row. Leaves are selected by branchless arithmetic on small integers."""
    index_type = np.min_scalar_type(-len(tree)).type

    def find_leaf_ids(node_id: int) -> np.ndarray:
        if node_id not in decisions:
            return index_type(node_id)
        right_ids = find_leaf_ids(tree[node_id]["right"])
        return right_ids + decisions[node_id].view(np.int8) * (
            find_leaf_ids(tree[node_id]["left"]) - right_ids
        )

    return np.array([node.get("value", 0.0) for node in tree]).take(find_leaf_ids(0))


def log_odds_to_risk(raw_score: str) -> str:
    """Return a SQL expression that converts log-odds to a score in [0, 1]."""
    return f"1 / (1 + exp(-{raw_score}))"


@dataclass(frozen=True)
class TreeModel:
    """An additive tree ensemble that predicts log-odds.

    A tree is a list of nodes, root first. Every node has a ``cover``. A leaf has a ``value``; a split has a
    ``feature``, a ``threshold`` or the ``categories`` going left, ``missing_left``, ``left`` and ``right``.
    """

    features: Sequence[str]
    categories: Mapping[str, Sequence[str]]
    base_score: float
    trees: Sequence[Tree]

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> TreeModel:
        categories = {
            name: document["categories"].get(name, [])
            for name in document["categorical_features"]
        }
        return cls(
            document["features"],
            categories,
            document["model"]["base_score"],
            document["model"]["trees"],
        )

    def to_document(self) -> dict[str, Any]:
        return {
            "model": {"base_score": self.base_score, "trees": self.trees},
            "features": list(self.features),
            "categorical_features": list(self.categories),
            "categories": dict(self.categories),
        }

    def with_inputs(self, clients_df: DataFrame) -> DataFrame:
        """Append ``inputs``, the features as an array of doubles. Categories are index-encoded, with -1 for unknown or null."""
        indexed_df = clients_df
        feature_exprs = {
            name: f"try_cast({quoted(name)} AS DOUBLE)" for name in self.features
        }
        for i, (name, categories) in enumerate(self.categories.items()):
            if name not in feature_exprs:
                continue
            if len(categories) <= MAX_INLINED_CATEGORIES:
                position_expr = f"array_position(CAST({array_literal(categories)} AS array<string>), string({quoted(name)}))"
            else:
                join_key = f"_category{i}"
                position_expr = f"_place{i}"
                lookup_rows = {
                    category: position
                    for position, category in enumerate(categories, 1)
                }.items()
                keyed_df = with_columns(
                    indexed_df, **{join_key: f"string({quoted(name)})"}
                )
                indexed_df = join_local_lookup(
                    keyed_df,
                    lookup_rows,
                    f"{join_key} string, {position_expr} int",
                    [join_key],
                )
            feature_exprs[name] = f"coalesce({position_expr}, 0) - 1D"
        return indexed_df.selectExpr(
            *map(quoted, clients_df.columns),
            f"{array(map(feature_exprs.get, self.features))} AS inputs",
        )

    def importance(self) -> dict[str, int]:
        """Return each feature's split count across all trees."""
        split_counts = Counter(
            node["feature"] for tree in self.trees for node in tree if "feature" in node
        )
        return {name: split_counts[name] for name in self.features}

    def goes_left(self, split: Node, matrix: np.ndarray) -> np.ndarray:
        values = matrix[self.features.index(split["feature"])]
        if "categories" in split:
            left_categories = set(split["categories"])
            left_mask = [
                category in left_categories
                for category in self.categories[split["feature"]]
            ]
            return np.array([*left_mask, split["missing_left"]]).take(
                values.astype(np.intp)
            )
        return (
            ~(values > split["threshold"])
            if split["missing_left"]
            else values <= split["threshold"]
        )

    def turns(self, tree: Tree, matrix: np.ndarray) -> SplitDecisions:
        return {
            node_id: self.goes_left(node, matrix)
            for node_id, node in enumerate(tree)
            if "feature" in node
        }

    def raw_scores(self, matrix: np.ndarray) -> np.ndarray:
        scores = np.full(matrix.shape[1], float(self.base_score))
        for tree in self.trees:
            scores += leaf_values(tree, self.turns(tree, matrix))
        return scores

    def raw_score(self) -> Column:
        """Return a log-odds column computed from the ``inputs`` column added by ``with_inputs``."""

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(self.raw_scores(input_matrix(batch, len(self.features))))

        # Declared non-deterministic only so that a later filter on the score does not run the model twice.
        return arrow_udf(score, "double").asNondeterministic()("inputs")

    def score(self, clients_df: DataFrame) -> DataFrame:
        """Append ``inputs``, ``raw_score`` and ``risk_score``. Raises an error listing any missing feature columns."""
        require_columns(clients_df, self.features, "The table to score")
        scored_df = self.with_inputs(clients_df).withColumn(
            "raw_score", self.raw_score()
        )
        return with_columns(scored_df, risk_score=log_odds_to_risk("raw_score"))
