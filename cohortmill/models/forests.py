"""Random forests for binary classification.

Each tree is trained on its own bootstrap sample, drawn from all patients. A patient's sample count is a Poisson draw
derived from a hash of the patient key and the tree ID. The forest is therefore independent of input partitioning,
and any task can determine the trees for which a patient is out-of-bag.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, get, lit, shiftleft, try_divide

from cohortmill.models.trees import (
    NODES_SCHEMA,
    StoppingCriteria,
    grow_tree_locally,
    vectors_to_matrix,
    nodes_to_table,
    require_model_size,
)
from cohortmill.operators.sampling import random_order, with_permuted_columns
from cohortmill.runtime import materialize, create_small_dataframe

ROWS_PER_TREE = 1_000_000

# SplitMix64 generator constants.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB
_MAX_BOOTSTRAP_COUNT = 16

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class BaggingParams:
    """Hyperparameters for training a random forest.

    Each bootstrap sample matches the input size, capped at about ``rows_per_tree`` because one task trains each tree.
    Each split considers ``predictors_per_split`` predictors; 0 means the square root of the number of predictors.
    """

    trees: int = 200
    growth: StoppingCriteria = StoppingCriteria()
    predictors_per_split: int = 0
    rows_per_tree: int = ROWS_PER_TREE
    seed: int = 1

    def grow(
        self, df: DataFrame, label: str, predictors: Sequence[str], key: str = "patid"
    ) -> DataFrame:
        """Train the forest and return the nodes of all trees, ignoring rows with a missing label or predictor."""
        patients_df = self._patients(
            df.dropna(subset=[label, *predictors]), label, predictors, key
        )
        return self._grow(patients_df, predictors, patients_df.count())

    def importance(
        self, df: DataFrame, label: str, predictors: Sequence[str], key: str = "patid"
    ) -> DataFrame:
        """Compute each predictor's normalized Gini importance and permutation importance (decrease in accuracy).

        Accuracy is measured out-of-bag: each patient is scored only by trees whose samples exclude that patient.
        """
        complete_df = df.select(key, label, *predictors).dropna()
        permuted_features = _assemble_features(
            [f"shuffled.{name}" for name in predictors]
        ).alias("shuffled")
        permuted_df = with_permuted_columns(complete_df, key, predictors, self.seed)
        patients_df = materialize(
            self._patients(permuted_df, label, predictors, key, permuted_features)
        )
        row_count = patients_df.count()
        sampling_rate = self._rate(row_count)
        forest = Forest.of(
            materialize(self._grow(patients_df, predictors, row_count)), predictors
        )

        def score_out_of_bag(batches: Batches) -> Batches:
            for batch in batches:
                x, x_permuted, is_event = (
                    vectors_to_matrix(batch["x"]),
                    vectors_to_matrix(batch["shuffled"]),
                    batch["y"].to_numpy() == 1,
                )
                x_variants = np.stack(
                    [
                        x,
                        *(
                            np.where(column_mask, x_permuted, x)
                            for column_mask in np.eye(len(predictors), dtype=bool)
                        ),
                    ]
                )
                risk_sums = np.zeros(x_variants.shape[:2])
                oob_tree_counts = np.zeros(len(x))
                for tree_id, root in forest.roots.items():
                    oob_indices = np.flatnonzero(
                        _bootstrap_counts(
                            batch["lot"].to_numpy(), tree_id, sampling_rate
                        )
                        == 0
                    )
                    risks = forest.risks_in_tree(
                        root, x_variants[:, oob_indices].reshape(-1, x.shape[1])
                    )
                    risk_sums[:, oob_indices] += risks.reshape(len(x_variants), -1)
                    oob_tree_counts[oob_indices] += 1
                correct_counts = (
                    ((2 * risk_sums >= oob_tree_counts) == is_event)
                    & (oob_tree_counts > 0)
                ).sum(axis=1)
                scored_counts = np.full(len(predictors), (oob_tree_counts > 0).sum())
                yield pa.record_batch(
                    {
                        "variable": predictors,
                        "lost": correct_counts[0] - correct_counts[1:],
                        "judged": scored_counts,
                    }
                )

        scores_by_predictor = patients_df.mapInArrow(
            score_out_of_bag, "variable string, lost long, judged long"
        ).groupBy("variable")
        accuracy_decreases = dict(
            scores_by_predictor.agg(
                try_divide(F.sum("lost"), F.sum("judged"))
            ).collect()
        )
        gini_shares = forest.impurity_shares()
        records = [
            {
                "variable": name,
                "gini_share": gini_shares[name],
                "gini_rank": rank,
                "accuracy_decrease": accuracy_decreases.get(name),
            }
            for rank, name in enumerate(
                sorted(predictors, key=lambda name: (-gini_shares[name], name)), start=1
            )
        ]
        schema = "variable string, gini_share double, gini_rank int, accuracy_decrease double"
        return create_small_dataframe(df.sparkSession, records, schema)

    def _patients(
        self,
        df: DataFrame,
        label: str,
        predictors: Sequence[str],
        key: str,
        *extra_columns: Column,
    ) -> DataFrame:
        key_hash = random_order(key, "bootstrap", self.seed).alias("lot")
        return df.select(
            key_hash,
            col(label).cast("int").alias("y"),
            _assemble_features(predictors).alias("x"),
            *extra_columns,
        )

    def _rate(self, row_count: int) -> float:
        return min(self.rows_per_tree / max(row_count, 1), 1.0)

    def _grow(
        self, patients_df: DataFrame, predictors: Sequence[str], row_count: int
    ) -> DataFrame:
        sampling_rate = self._rate(row_count)
        predictors_per_split = self.predictors_per_split or math.isqrt(len(predictors))

        def grow_tree(sample_chunks: pa.Table) -> pa.Table:
            tree_id = sample_chunks["tree"][0].as_py()
            n, events, *columns = (
                _flatten_to_numpy(list_column)
                for list_column in sample_chunks.drop_columns("tree").columns
            )
            predictor_sampling = (
                np.random.default_rng([self.seed % 2**64, tree_id]),
                predictors_per_split,
            )
            return nodes_to_table(
                tree_id,
                grow_tree_locally(
                    columns, n, events, self.growth, draw=predictor_sampling
                ),
            )

        # Trees with small samples share a task.
        parallelism = patients_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            self.trees,
            max(
                parallelism,
                math.ceil(self.trees * row_count * sampling_rate / ROWS_PER_TREE),
            ),
        )
        samples_df = self._samples(
            patients_df, len(predictors), sampling_rate
        ).repartitionById(num_partitions, col("tree"))
        nodes_df = samples_df.groupBy("tree").applyInArrow(grow_tree, NODES_SCHEMA)
        return nodes_df.withColumn("variable", get(lit(list(predictors)), "variable"))

    def _samples(
        self, patients_df: DataFrame, width: int, sampling_rate: float
    ) -> DataFrame:
        """Return each tree's bootstrap sample in chunks: arrays of counts ``n``, ``events`` and predictors x0, x1, ...

        Patients are sorted first so that those with identical predictors are aggregated into one entry, which does
        not affect any split. Sorting also gives the arrays long runs that compress well in the shuffle.
        """
        feature_names = [f"x{j}" for j in range(width)]

        def draw_bootstrap_samples(batches: Batches) -> Batches:
            for batch in batches:
                key_hashes, y, x = (
                    batch["lot"].to_numpy(),
                    batch["y"].to_numpy(),
                    vectors_to_matrix(batch["x"]),
                )
                group_starts = np.flatnonzero(
                    np.append(True, (x[1:] != x[:-1]).any(axis=1))
                )
                group_features = x[group_starts].T.copy()
                for tree_id in range(self.trees):
                    sample_counts = _bootstrap_counts(
                        key_hashes, tree_id, sampling_rate
                    )
                    n, events = (
                        np.add.reduceat(counts, group_starts).astype(np.int32)
                        for counts in (sample_counts, sample_counts * y)
                    )
                    if len(sampled_indices := np.flatnonzero(n)):
                        offsets = pa.array([0, len(sampled_indices)], pa.int32())
                        list_arrays = [
                            pa.ListArray.from_arrays(offsets, values[sampled_indices])
                            for values in (n, events, *group_features)
                        ]
                        yield pa.record_batch(
                            [pa.array([tree_id], pa.int32()), *list_arrays],
                            ["tree", "n", "events", *feature_names],
                        )

        sort_columns = [col("x")[j] for j in range(width)]
        sorted_df = (
            patients_df.select("lot", "y", "x")
            .repartitionByRange(*sort_columns, "lot")
            .sortWithinPartitions(*sort_columns)
        )
        feature_schema = ", ".join(f"{name} array<double>" for name in feature_names)
        return sorted_df.mapInArrow(
            draw_bootstrap_samples,
            f"tree int, n array<int>, events array<int>, {feature_schema}",
        )


@dataclass(frozen=True)
class Forest:
    """Trees stored as node-indexed arrays for scoring. A leaf has an infinite threshold and is its own left child."""

    predictors: Sequence[str]
    roots: dict[int, int]
    depth: int
    variable: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    n: np.ndarray
    risk: np.ndarray

    @classmethod
    def of(cls, nodes_df: DataFrame, predictors: Sequence[str]) -> "Forest":
        """Build a ``Forest`` by collecting the stored nodes of a forest or a single tree to the driver."""
        require_model_size(nodes_df.count())
        tree_id = col("tree") if "tree" in nodes_df.columns else lit(0)
        node_key = (shiftleft(tree_id.cast("long"), 32) + col("node")).alias("place")
        table = (
            nodes_df.select(node_key, "variable", "threshold", "n", "events")
            .toArrow()
            .sort_by("place")
        )
        node_key, n, events = (
            table[name].to_numpy() for name in ("place", "n", "events")
        )
        node_id = node_key % 2**32
        predictor_index = pc.index_in(table["variable"], pa.array(predictors))
        if predictor_index.null_count != table["variable"].null_count:
            raise ValueError(
                f"the trees split on other variables than {', '.join(predictors)}"
            )
        threshold = table["threshold"].fill_null(math.inf).to_numpy()
        left = np.searchsorted(node_key, node_key + node_id * np.isfinite(threshold))
        roots = dict(
            zip(
                (node_key[node_id == 1] >> 32).tolist(),
                np.flatnonzero(node_id == 1).tolist(),
            )
        )
        depth = int(node_id.max(initial=1)).bit_length() - 1
        return cls(
            predictors,
            roots,
            depth,
            predictor_index.fill_null(0).to_numpy(),
            threshold,
            left,
            n,
            events / n,
        )

    def risks_in_tree(self, root: int, x: np.ndarray) -> np.ndarray:
        """Return the event rate of the leaf that each row reaches in the tree at ``root``."""
        node_indices = np.full(len(x), root)
        row_offsets = np.arange(len(x)) * x.shape[1]
        for _ in range(self.depth):
            node_indices = self.left[node_indices] + (
                x.take(row_offsets + self.variable[node_indices])
                > self.threshold[node_indices]
            )
        return self.risk[node_indices]

    def probability(self) -> Column:
        """Return the mean predicted risk across trees, or null if any predictor is null or the training set was empty."""

        @arrow_udf("double")
        def mean_risk(vectors: pa.Array) -> pa.Array:
            x = vectors_to_matrix(vectors)
            risk_sums = sum(
                (self.risks_in_tree(root, x) for root in self.roots.values()),
                np.zeros(len(x)),
            )
            return pa.array(
                risk_sums / max(len(self.roots), 1),
                mask=np.isnan(x).any(axis=1) | (not self.roots),
            )

        return mean_risk(_assemble_features(self.predictors))

    def impurity_shares(self) -> dict[str, float]:
        """Return each predictor's share of the total decrease in Gini impurity across all splits."""
        impurity = self.n * self.risk * (1 - self.risk)
        internal_nodes = np.flatnonzero(np.isfinite(self.threshold))
        decrease = (
            impurity[internal_nodes]
            - impurity[self.left[internal_nodes]]
            - impurity[self.left[internal_nodes] + 1]
        )
        predictor_totals = np.bincount(
            self.variable[internal_nodes], decrease.clip(0), len(self.predictors)
        )
        return dict(
            zip(
                self.predictors,
                (predictor_totals / (predictor_totals.sum() or 1)).tolist(),
            )
        )


def _assemble_features(columns: Sequence[str]) -> Column:
    return array(*[col(name).cast("double") for name in columns])


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy()


def _bootstrap_counts(
    key_hashes: np.ndarray, tree_id: int, sampling_rate: float
) -> np.ndarray:
    """Return the number of times each patient appears in a tree's Poisson bootstrap sample."""
    state = key_hashes.view(np.uint64) + np.uint64((tree_id + 1) * _STEP % 2**64)
    state = (state ^ state >> 30) * np.uint64(_FIRST_MIXER)
    state = (state ^ state >> 27) * np.uint64(_SECOND_MIXER)
    poisson_pmf = [
        math.exp(-sampling_rate) * sampling_rate**count / math.factorial(count)
        for count in range(_MAX_BOOTSTRAP_COUNT)
    ]
    return np.searchsorted(
        np.cumsum(poisson_pmf), (state ^ state >> 31) / 2.0**64, "right"
    )
