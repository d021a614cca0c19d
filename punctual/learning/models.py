"""Training, persistence and scoring for the gradient-boosted delay model."""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.learning.bins import (
    MAX_BINS,
    MAX_INDICATORS,
    Bins,
    count_categories,
    compute_indicator_splits,
    cast_split_inputs,
    compute_threshold_splits,
)
from punctual.learning.blocks import as_blocks
from punctual.learning.boosting import (
    BoostingParams,
    FitSpec,
    fit_boosted_trees,
    with_node_counts,
)
from punctual.learning.matrix import TrainingSet
from punctual.learning.trees import LEAF, TreeEnsemble, logistic
from punctual.operators.encoding import get_reference_categories
from punctual.sources import files
from punctual.sources.versions import get_current_version_path, new_version

log = logging.getLogger(__name__)

PROBABILITY_COLUMN = "delay_probability"
TREES_FILE = "trees.parquet"

_INPUTS_FILE = "inputs.json"
_SCORING_BATCH_ROWS = 8192


def require_model(spark: SparkSession, model_path: str) -> str:
    """Return the directory of the model's current version, or raise ``MissingInputError`` if there is none."""
    if version_dir := get_current_version_path(spark, model_path):
        return version_dir
    raise files.MissingInputError(
        f"The model is missing or unfinished: expected {model_path}"
    )


def predict_probability(
    trees: TreeEnsemble,
    link: Callable[[np.ndarray], np.ndarray],
    features: Sequence[str],
    categories: Sequence[str] = (),
) -> Column:
    """Return a probability column computed by applying ``link`` to the sum of each row's leaf values."""
    column_names = [*features, *categories]

    @F.arrow_udf("double")
    def probability(*columns: pa.Array) -> pa.Array:
        codes = trees.bins.encode(pa.record_batch(list(columns), names=column_names))
        batches = np.split(
            codes,
            range(_SCORING_BATCH_ROWS, codes.shape[1], _SCORING_BATCH_ROWS),
            axis=1,
        )
        return pa.array(
            link(np.concatenate([trees.margins(batch) for batch in batches]))
        )

    return probability(*cast_split_inputs(features, categories))


@dataclass(frozen=True)
class DelayModel:
    """A boosted tree ensemble with its input column names.

    ``categories`` maps each one-hot encoded column to its reference category, which has no indicator. A loaded
    model records its version directory in ``folder``, so it reads its own artifacts even after it is superseded.
    """

    trees: TreeEnsemble
    features: list[str]
    categories: Mapping[str, str | None] = field(default_factory=dict)
    folder: str | None = None

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        params: BoostingParams,
        categories: Sequence[str] = (),
        max_bins: int = MAX_BINS,
        max_indicators: int = MAX_INDICATORS,
    ) -> DelayModel:
        """Train on materialized rows, learning each split's null direction. Empty input gives a neutral model.

        Candidate splits are ``max_bins`` quantiles of each feature, plus indicators for the
        ``max_indicators`` most frequent values of each column in ``categories``.
        """
        if not training.size:
            log.warning(
                "There are no labelled rows to train on; the model will favour neither class."
            )
        splits = compute_threshold_splits(
            training.rows, training.feature_means, max_bins, training.size
        )
        counts_df = (
            files.materialize(count_categories(training.rows, categories))
            if categories
            else None
        )
        references = get_reference_categories(counts_df, categories)
        for column, reference in references.items():
            splits += compute_indicator_splits(
                counts_df, column, reference, max_indicators
            )
        with as_blocks(training, Bins(splits), categories) as blocks:
            return cls(
                with_node_counts(
                    blocks, fit_boosted_trees(blocks, [FitSpec(params)])[0]
                ),
                list(training.features),
                references,
            )

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> DelayModel:
        """Load the current version at ``model_path``, or a specific version if given its directory."""
        return cls.read(spark, require_model(spark, model_path))

    @classmethod
    def read(cls, spark: SparkSession, version_dir: str) -> DelayModel:
        """Read the model in ``version_dir``, whether or not it is the current version."""
        nodes = pq.ParquetFile(
            pa.BufferReader(
                files.read_bytes(spark, files.join_path(version_dir, TREES_FILE))
            )
        ).read()
        inputs = json.loads(
            files.read_text(spark, files.join_path(version_dir, _INPUTS_FILE))
        )
        return cls(TreeEnsemble.from_table(nodes), **inputs, folder=version_dir)

    def save(
        self,
        spark: SparkSession,
        model_path: str,
        documents: Mapping[str, object] | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Atomically publish the model, its JSON ``documents`` and its ``tables`` as the current version."""
        buffer = pa.BufferOutputStream()
        pq.write_table(self.trees.to_table(), buffer)
        inputs = {"features": self.features, "categories": self.categories}
        with new_version(spark, model_path) as version_dir:
            files.write_bytes(
                spark,
                files.join_path(version_dir, TREES_FILE),
                buffer.getvalue().to_pybytes(),
            )
            for name, content in {_INPUTS_FILE: inputs, **(documents or {})}.items():
                text = json.dumps(content, indent=2, default=str)
                files.write_text(spark, files.join_path(version_dir, name), text + "\n")
            for name, df in (tables or {}).items():
                df.write.parquet(files.join_path(version_dir, name))

    def path(self, name: str) -> str:
        """Return the path to one of a loaded model's documents or tables."""
        return files.join_path(self.folder, name)

    @property
    def importances(self) -> dict[str, float]:
        """The fraction of total split gain for each feature, and for each indicator used in a split."""
        nodes = np.concatenate(self.trees.levels)
        gains = Counter(dict.fromkeys(self.features, 0.0))
        for split_id, gain in nodes[nodes["split"] != LEAF][["split", "gain"]].tolist():
            split = self.trees.bins.splits[split_id]
            gains[
                (
                    split.feature
                    if split.category is None
                    else f"{split.feature}_{split.category}"
                )
            ] += gain
        total = gains.total() or 1
        return {name: gain / total for name, gain in gains.items()}

    def score(self, df: DataFrame, output_col: str = PROBABILITY_COLUMN) -> DataFrame:
        """Add a delay probability column. Features are resolved by name and must all be present."""
        missing = [
            column
            for column in (*self.features, *self.categories)
            if column not in df.columns
        ]
        if missing:
            raise ValueError(
                f"Cannot score rows that lack the model's features: {', '.join(missing)}"
            )
        return df.withColumn(
            output_col,
            predict_probability(
                self.trees, logistic, self.features, list(self.categories)
            ),
        )
