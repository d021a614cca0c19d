"""Test that categories are counted in a single pass and bin codes come from threshold comparisons."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from punctual.learning.bins import Bins, Split
from punctual.learning.boosting import BoostingParams
from punctual.learning.matrix import TrainingSet
from punctual.learning.models import DelayModel


def test_fit_scan_count_is_independent_of_categorical_column_count(spark):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(lambda _: rows_read.add(1) or True, "boolean")
    category_exprs = (
        "concat('a', id % 3) AS a",
        "if(id % 4 = 0, NULL, id % 4 + 8) AS b",
        "string(NULL) AS c",
    )
    df = (
        spark.range(60)
        .filter(count_reads_udf("id"))
        .selectExpr(
            "id AS visit_id", "int(id % 3 = 1) delayed", "id x", *category_exprs
        )
    )
    training_set = TrainingSet.of(df, ["x"])

    def fit_and_count_reads(categorical_columns):
        reads_before = rows_read.value
        return (
            DelayModel.fit(
                training_set, BoostingParams(1, 1, 0.3), categorical_columns
            ),
            rows_read.value - reads_before,
        )

    (_, one_column_reads), (model, three_column_reads) = fit_and_count_reads(
        ["a"]
    ), fit_and_count_reads(["a", "b", "c"])
    assert three_column_reads == one_column_reads
    assert model.categories == {"a": "a0", "b": "9", "c": None}
    assert [split.category for split in model.trees.bins.splits if split.category] == [
        "a1",
        "a2",
        "10",
        "11",
    ]


def test_bin_code_counts_thresholds_at_or_below_value():
    bins = Bins([Split("x", threshold, True) for threshold in (-1.0, 0.0, 2.5)])
    batch = pa.record_batch(
        {"x": [-np.inf, -1.0, -0.0, 2.4, 2.5, np.inf, np.nan, None]}
    )
    assert bins.encode(batch).tolist() == [[0, 1, 2, 2, 3, 3, 4, 4]]
