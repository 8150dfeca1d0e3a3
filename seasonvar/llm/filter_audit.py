"""Audit what each filter of a cleaning pipeline removes, for every possible filter order.

A filter's result for a document does not depend on its position in the pipeline. A single scan
therefore computes a bitmask of the filters each document fails, and the corpus is aggregated into
*cells*: counts per part and mask. A recursive CTE then enumerates all orders one filter at a time,
tracking the bits applied so far and computing each step's metrics from the cells. Documents are
never rescanned, regardless of the number of orders.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    split,
    struct,
    substring,
    unhex,
    when,
)

from seasonvar.llm.groups import with_group_aggregates
from seasonvar.llm.texts import column, replace_with_spaces, clean_text
from seasonvar.operators.joins import lookup_join
from seasonvar.workspace import pinned

# Sentinel condition: a row fails if a row with a smaller id, in any part, has identical text.
REPEATED = "repeated"

# Maps each filter's letter to the condition under which a document fails it.
STANDARD_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100L * regexp_count(text, '[A-Z]') > 2L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": REPEATED,
}

# Eight filters already give 40,320 permutations.
MAX_FILTERS = 8

_REMOVED_AT_STEP = "mask & applied = 0 AND mask & bit > 0"
# Maps each per-step metric to the count it sums and the predicate that selects its cells.
_METRICS = {
    "kept": ("docs", "mask & (applied | bit) = 0"),
    "removed": ("docs", _REMOVED_AT_STEP),
    "redundant": ("docs", "mask & applied > 0 AND mask & bit > 0"),
    "unique_fails": ("docs", "mask = bit"),
    "good_lost": ("good", _REMOVED_AT_STEP),
    "toxic_lost": ("toxic", _REMOVED_AT_STEP),
}

# Spark does not allow GROUP BY in a recursive step, so each part's cells are joined as one array.
_METRIC_SUMS_SQL = ", ".join(
    f"aggregate(cells, 0L, (n, c) -> n + if({predicate.replace('mask', 'c.mask')}, c.{count_col}, 0))"
    for count_col, predicate in _METRICS.values()
)
# LIMIT ALL lifts Spark's recursive CTE row limit, which inputs with many parts would exceed.
_PREFIXES_SQL = f"""
WITH RECURSIVE prefixes(part, prefix, applied, {", ".join(_METRICS)}) AS (
    SELECT part, '', 0, {", ".join("0L" for _ in _METRICS)} FROM {{parts}}
    UNION ALL
    SELECT part, prefix || letter, applied | bit, {_METRIC_SUMS_SQL}
    FROM prefixes JOIN {{parts}} USING (part)
    LATERAL VIEW inline(filters) AS letter, bit
    WHERE applied & bit = 0
)
SELECT * FROM prefixes LIMIT ALL
"""


def compute_failure_masks(
    docs: DataFrame,
    filters: Mapping[str, str] = STANDARD_FILTERS,
    part_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``id``, ``part`` and a ``mask`` with one bit set per failed filter.

    Conditions are SQL expressions over ``text``, ``n_words`` and ``n_distinct_words``, with words
    split on ASCII whitespace. A document passes if the condition evaluates to null. Null texts and
    parts are treated as empty strings. For ``REPEATED``, a null id is neither smaller nor greater
    than any other, and rows with the same id do not count as duplicates of each other.
    """
    rows = docs.select(
        column(id_col).alias("id"),
        clean_text(part_col).alias("part"),
        clean_text(text_col).alias("text"),
    )
    words = array_remove(split(replace_with_spaces(col("text")), " "), "")
    stats_df = rows.withColumn("words", words).selectExpr(
        "* EXCEPT (words)",
        "bigint(size(words)) AS n_words",
        "bigint(size(array_distinct(words))) AS n_distinct_words",
    )

    def build_mask(conditions: Mapping[int, str]) -> Column:
        failure_bits = [
            when(expr(cond), 1 << i).otherwise(0) for i, cond in conditions.items()
        ]
        return reduce(add, failure_bits, lit(0))

    conditions_by_bit = dict(enumerate(filters.values()))
    mask = build_mask(
        {i: cond for i, cond in conditions_by_bit.items() if cond != REPEATED}
    ).alias("mask")
    if REPEATED not in filters.values():
        return pinned(stats_df.select("id", "part", mask))
    digest = unhex(sha2("text", 256)).alias("digest")
    row_id = monotonically_increasing_id().alias("row")
    masks_df = pinned(stats_df.select("id", "part", mask, digest, row_id))
    duplicate_mask = build_mask(
        {i: "id > first" for i, cond in conditions_by_bit.items() if cond == REPEATED}
    )
    grouped_df = with_group_aggregates(masks_df, "digest", "row", first=(F.min, "id"))
    return pinned(
        grouped_df.select("id", "part", (col("mask") + duplicate_mask).alias("mask"))
    )


def count_by_mask(
    masks: DataFrame, labels: DataFrame | None, id_col: str = "doc_id"
) -> DataFrame:
    """Count all (``docs``), ``good`` and ``toxic`` documents per ``part`` and ``mask``.

    A document is good if any row of ``labels`` with its id has ``quality = 1``, and toxic if any
    has ``toxic = 1``. Null ids and null labels never match.
    """
    if labels is None:
        labelled_df = masks.selectExpr("*", "false AS good", "false AS toxic")
    else:
        labels_by_id = labels.groupBy(column(id_col).alias("id")).agg(
            expr("any(quality = 1) AS good"), expr("any(toxic = 1) AS toxic")
        )
        labelled_df = lookup_join(
            masks, pinned(labels_by_id.filter("good OR toxic")), ["id"], "left"
        )
    return labelled_df.groupBy("part", "mask").agg(
        count("*").alias("docs"),
        *[count_if(name).alias(name) for name in ("good", "toxic")],
    )


def audit_filter_orders(mask_counts: DataFrame, letters: str) -> DataFrame:
    """Compute the output of :func:`audit_filters` from the output of :func:`count_by_mask`.

    ``letters`` names the filters in bit order. Counts from several corpora may be unioned first.
    """
    filters = [struct(lit(letter), lit(1 << i)) for i, letter in enumerate(letters)]
    cell = struct("mask", "docs", "good", "toxic")
    parts = mask_counts.groupBy("part").agg(
        collect_list(cell).alias("cells"), array(*filters).alias("filters")
    )
    prefixes = pinned(mask_counts.sparkSession.sql(_PREFIXES_SQL, parts=pinned(parts)))

    steps = prefixes.filter(length("prefix") == len(letters)).selectExpr(
        "part",
        "prefix AS filter_order",
        f"explode(sequence(1, {len(letters)})) AS step",
    )
    steps = steps.withColumn("prefix", left("filter_order", "step"))
    filter_window = Window.partitionBy("part", substring("prefix", -1, 1))
    return steps.join(prefixes, ["part", "prefix"]).select(
        "part",
        "filter_order",
        "step",
        *_METRICS,
        F.sum("removed").over(filter_window).alias("shapley"),
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame | None = None,
    filters: Mapping[str, str] = STANDARD_FILTERS,
    part_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` and 1-based ``step``, including zeros.

    ``kept`` counts the documents remaining after the step and ``removed`` those it drops;
    ``good_lost`` and ``toxic_lost`` count the removed documents with each label. ``redundant``
    counts documents that fail the step's filter but were removed earlier, and ``unique_fails``
    those that fail only this filter. ``shapley`` sums the filter's ``removed`` over all orders;
    divide it by the number of orders to get the Shapley value.

    Every row counts as a document, including duplicates, and empty input gives an empty result.
    Each text must fit in a task's memory. See :func:`compute_failure_masks` and
    :func:`count_by_mask` for null handling.
    """
    if not 0 < len(filters) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in filters
    ):
        raise ValueError(f"Give 1 to {MAX_FILTERS} filters, each named by one letter.")
    masks = compute_failure_masks(docs, filters, part_col, id_col, text_col)
    return audit_filter_orders(count_by_mask(masks, labels, id_col), "".join(filters))
