"""Remove boilerplate lines that appear on many distinct sites.

A line repeated within one site is treated as that site's content, regardless of frequency. A line shared by many
sites is boilerplate, such as a cookie banner or licence. Each line's distinct site count is estimated with a
HyperLogLog sketch, which has bounded size and merges across tasks. Exact counts are computed only for lines whose
estimate is too close to the threshold. Everything here runs in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.documents import (
    WHITE_SPACE,
    wrap_documents,
    bind_once,
    select_keyed_texts,
)
from fleetlens.llm.runtime import steps
from fleetlens.storage import Materializer, materialize

# Skip the exact count when the estimate is this many standard errors away from the threshold.
_STD_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame, *, site: str = "source", min_sites: int = 10, precision: int = 10
) -> DataFrame:
    """Remove lines that occur across at least ``min_sites`` distinct values of the ``site`` column.

    Returns all rows and columns, with the remaining lines in their original order in ``text``. Adds ``n_lines`` and
    ``n_removed_lines``, replacing any input columns with those names. Each sketch has ``2 ** precision`` registers.

    Lines are split on line feeds and compared by a 64-bit hash after trimming ASCII whitespace. Blank lines are
    always kept. Null text stays null, null and empty texts have zero lines, and text containing only boilerplate
    becomes empty. Null sites count as one site, and duplicate rows do not increase the site count. Null IDs and very
    long texts get no special handling. Empty input returns no rows.
    """
    cleaned = _strip_frequent_lines(docs, site, min_sites, precision)
    count_cols = ["n_lines", "n_removed_lines"]
    result = cleaned.withColumn("document", F.col("document").dropFields(*count_cols))
    return result.select("document.*", *count_cols)


def without_boilerplate(
    docs: DataFrame, *, site: str = "source", min_sites: int = 10
) -> DataFrame:
    """Like :func:`remove_boilerplate`, but return only the input columns and drop rows that become blank."""
    cleaned = _strip_frequent_lines(docs, site, min_sites, precision=10)
    is_all_boilerplate = (F.col("n_removed_lines") > 0) & (
        _trim_whitespace(F.col("document.text")) == ""
    )
    return cleaned.filter(~is_all_boilerplate).select("document.*")


def _strip_frequent_lines(
    docs: DataFrame, site: str, min_sites: int, precision: int
) -> DataFrame:
    if min_sites < 2:
        raise ValueError("Boilerplate is spread over at least two sites")
    numbered_lines = select_keyed_texts(docs, F.xxhash64(site).alias("site")).select(
        "key", "site", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    trimmed_line = _trim_whitespace(F.col("line"))
    with steps(docs.sparkSession) as materializer:
        lines = materializer(
            numbered_lines.filter(trimmed_line != "").withColumn(
                "line", F.xxhash64(trimmed_line)
            )
        )
        boilerplate = lines.join(
            materializer(
                _find_frequent_lines(lines, min_sites, precision, materializer)
            ),
            "line",
            "left_semi",
        )
        removals = materialize(
            boilerplate.groupBy("key").agg(F.collect_set("number").alias("removed"))
        )

    def join_remaining_lines(text_lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: F.get(text_lines, index)), "\n"
        )

    text = F.col("document.text")
    cleaned_text = F.when(F.col("removed").isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining_lines)
    )
    # Removals grow with the corpus, so force a sort-merge join to avoid a broadcast and keep the plan stable at any size.
    joined = wrap_documents(docs).join(removals.hint("merge"), "key", "left")
    return joined.select(
        F.col("document").withField("text", cleaned_text).alias("document"),
        F.when(text != "", F.size(F.split(text, "\n")))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
    )


def _find_frequent_lines(
    lines: DataFrame, min_sites: int, precision: int, materializer: Materializer
) -> DataFrame:
    """Return the hashes of lines that appear on at least ``min_sites`` distinct sites."""
    margin = math.exp(_STD_ERROR_MARGIN * 1.04 / math.sqrt(2**precision))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", precision))
    approx_site_counts = lines.groupBy("line").agg(estimate.alias("sites"))
    candidates = materializer(
        approx_site_counts.filter(F.col("sites") >= math.floor(min_sites / margin))
    )
    is_above_margin = F.col("sites") > math.ceil(min_sites * margin)

    borderline = lines.join(candidates.filter(~is_above_margin), "line", "left_semi")
    confirmed = (
        borderline.groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return candidates.filter(is_above_margin).union(confirmed).select("line")


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))
