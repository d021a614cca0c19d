"""Remove boilerplate lines that appear on many sites, such as menus, notices and footers.

A line repeated within one site may be real content; a line shared by many sites is boilerplate. Distinct sites
per line hash are estimated with a HyperLogLog sketch, which is merged map-side and stays small for any number
of sites. Exact counts are computed only for lines whose estimate is too close to the threshold to be reliable.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.corpus import join_by_key, row_key, pack_rows, working_tables
from punctual.sources.files import materialize

MIN_SITES = 10
SKETCH_BITS = 12
MIN_DOCUMENT_BYTES = 400

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6
_BLANKS = " \t\r"


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one row per non-blank line, with its ``key``, hashed ``site``, ``line_no`` and ``line_hash``.

    ``n_lines`` is the document's non-blank line count and ``n_bytes`` is its size in bytes.
    """
    hashes = F.transform(
        F.split("text", "\n"), lambda line: F.xxhash64(F.btrim(line, F.lit(_BLANKS)))
    )
    blank_hash = F.xxhash64(F.lit(""))
    cols = (row_key(docs), F.xxhash64(docs[site_col]), F.octet_length("text"), hashes)
    hashed = docs.select(*cols).toDF("key", "site", "n_bytes", "hashes")
    hashed = hashed.withColumn("n_lines", F.size(F.array_remove("hashes", blank_hash)))
    lines = hashed.select(
        "*", F.posexplode_outer("hashes").alias("line_no", "line_hash")
    ).drop("hashes")
    return lines.filter(F.col("line_hash") != blank_hash)


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return the ``line_hash`` values that occur on at least ``min_sites`` distinct sites."""
    error_factor = 1 + _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    n_sites = F.col("sites")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
        "sites"
    )
    candidates = materialize(
        lines.groupBy("line_hash")
        .agg(estimate)
        .filter(n_sites >= math.floor(min_sites / error_factor))
    )
    above_margin = n_sites > math.ceil(min_sites * error_factor)

    borderline = lines.select("line_hash", "site").join(
        candidates.filter(~above_margin), "line_hash", "left_semi"
    )
    # Materialize so the distinct count is partitioned by line and site instead of inheriting the join's skew.
    exact_counts = (
        materialize(borderline)
        .distinct()
        .groupBy("line_hash")
        .agg(F.count("*").alias("sites"))
    )
    return (
        candidates.filter(above_margin)
        .unionByName(exact_counts.filter(n_sites >= min_sites))
        .select("line_hash")
    )


def _exempt_first_copy(removals: DataFrame, min_bytes: int) -> DataFrame:
    """Exclude from ``removals`` the lowest doc_id of each all-boilerplate text of at least ``min_bytes``."""
    fully_removed = removals.filter(
        (F.size("removed") == F.col("n_lines")) & (F.col("n_bytes") >= min_bytes)
    )
    exempt = fully_removed.groupBy("key.text_hash").agg(
        F.min("key.doc_id").alias("doc_id")
    )
    return removals.join(
        exempt.select(F.struct("doc_id", "text_hash").alias("key")), "key", "left_anti"
    )


def _strip_boilerplate_lines(
    docs: DataFrame,
    site_col: str,
    min_sites: int,
    sketch_bits: int,
    min_exempt_bytes: int | None,
) -> DataFrame:
    """Return each document as a ``row`` struct with cleaned text, and its removed line count as ``lost``."""
    with working_tables(docs.sparkSession) as retain:
        lines = materialize(_explode_lines(docs, site_col))
        matched = lines.join(
            materialize(find_boilerplate_lines(lines, min_sites, sketch_bits)),
            "line_hash",
            "left_semi",
        )
        removals = matched.groupBy("key", "n_bytes", "n_lines").agg(
            F.collect_set("line_no").alias("removed")
        )
        if min_exempt_bytes is not None:
            removals = _exempt_first_copy(materialize(removals), min_exempt_bytes)
        removals = retain(removals.select("key", "removed"))

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    # As a plain column, the split would be inlined into a caller's filter and re-evaluated for every line.
    cleaned_text = F.transform(
        F.array(F.split("row.text", "\n")), join_remaining_lines
    )[0]
    joined = join_by_key(pack_rows(docs), removals, "left")
    changed = F.isnotnull("removed")
    row = F.col("row").withField(
        "text", F.when(changed, cleaned_text).otherwise(F.col("row.text"))
    )
    return joined.select(
        row.alias("row"),
        F.when(changed, F.size("removed")).otherwise(0).cast("bigint").alias("lost"),
    )


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from ``text``, keeping all rows and columns.

    Adds or overwrites ``n_lines_removed``. Lines are split on line feeds and compared by a 64-bit hash
    after trimming. Blank lines are always kept. Null text stays null, and text containing only
    boilerplate becomes empty. All rows with a null site count as one site, and duplicate rows do not
    increase the site count. Long texts are not truncated.
    """
    row = F.col("row").withField("n_lines_removed", F.col("lost"))
    return (
        _strip_boilerplate_lines(docs, site_col, min_sites, sketch_bits, None)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    document_bytes: int | None = MIN_DOCUMENT_BYTES,
) -> DataFrame:
    """Remove boilerplate like ``remove_boilerplate``, but add no column and drop rows that become blank.

    A text of at least ``document_bytes`` that would lose every line is treated as a widely copied document. Its
    lowest doc_id is left unchanged so the corpus keeps one copy. Pass None to disable this exemption.
    """
    cleaned = _strip_boilerplate_lines(
        docs, site_col, min_sites, SKETCH_BITS, document_bytes
    )
    return cleaned.filter((F.col("lost") == 0) | F.col("row.text").rlike(r"\S")).select(
        "row.*"
    )
