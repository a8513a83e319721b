"""Allow or block pages by host and path without joining them to the rules.

Each URL has a few candidate lookup keys, each a host suffix plus a path prefix. A Bloom filter cascade built over
all keys in the corpus identifies exactly which ones are rules. Classification is a projection: pages are scanned
twice and never shuffled, so host skew has no cost. Everything runs in the JVM.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.bloom import FIRST_PROBES, BloomFilterCascade
from fleetlens.llm.runtime import steps
from fleetlens.operators.costly import with_column_no_pushdown

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    first_probes: int = FIRST_PROBES,
) -> DataFrame:
    """For pages ``(page_id, url)``, return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path continues up to
    ``?`` or ``#``. A rule ``(action, host, path)`` matches its host and all subdomains by path prefix. The longest
    matching rule determines the verdict, falling back to ``default``. ``pages`` must be deterministic across reads.
    Increasing ``first_probes`` makes the cascade larger but reduces the shuffle needed to build it.

    Ties in rule length go to the longer host, and block takes precedence when a rule has both actions. A rule
    without a path matches every path; a missing host or unknown action raises an error. A null URL or one without
    ``://`` has an empty host and path and matches no rule. Duplicate rows, null ids and very long URLs are
    classified normally. Empty ``pages`` returns no rows, empty ``rules`` gives every page the default, and extra
    columns are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default must be {ALLOW!r} or {BLOCK!r}")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_df = pages.select(
        "page_id",
        _lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    with steps(pages.sparkSession) as materialize:
        valid_rules_df = materialize(_validate_rules(rules))
        keyed_df = with_column_no_pushdown(
            parsed_df, "keys", _build_lookup_keys(valid_rules_df)
        )
        rule_filter = BloomFilterCascade.build(
            valid_rules_df,
            keyed_df.select(F.explode("keys").alias("key")),
            materialize,
            first_probes,
        )
        block_filter = BloomFilterCascade.build(
            valid_rules_df.filter(F.col("action") == BLOCK),
            valid_rules_df,
            materialize,
            first_probes,
        )

    matches = F.filter("keys", lambda key: rule_filter.holds(key))
    longest_match = F.array_max(
        F.transform(
            matches, lambda key, idx: F.struct(F.length(key), idx, key.alias("key"))
        )
    )
    rule = F.col("rule")
    verdict = (
        F.when(rule.isNull(), default)
        .when(block_filter.holds(rule), BLOCK)
        .otherwise(ALLOW)
    )
    return with_column_no_pushdown(keyed_df, "rule", longest_match["key"]).select(
        *parsed_df.columns, rule, verdict.alias("verdict")
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    normalized_df = rules.select(
        "action",
        _lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    is_valid = (
        F.col("action").isin(ALLOW, BLOCK)
        & F.col("host").rlike("^[^/]+$")
        & F.col("path").rlike("^(/|$)")
    )
    if invalid_rule := normalized_df.filter(
        ~F.coalesce(is_valid, F.lit(False))
    ).first():
        raise ValueError(f"This is no rule: {invalid_rule}")
    return normalized_df.withColumn("key", F.concat("host", "path"))


def _build_lookup_keys(rules: DataFrame) -> Column:
    """Build a page's lookup keys, shortest host first, using only label counts and path lengths found in ``rules``."""
    label_counts, path_lengths = rules.agg(
        F.collect_set(_label_count(F.col("host"))), F.collect_set(F.length("path"))
    ).first()

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.filter(
            F.lit(sorted(sizes)).cast("array<int>"), lambda size: size <= max_size
        )

    def build_suffix_keys(n_labels: Column) -> Column:
        suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -n_labels
        )
        return F.transform(
            filter_sizes(path_lengths, F.length("path")),
            lambda n: F.concat(suffix, F.left("path", n)),
        )

    return F.flatten(
        F.transform(
            filter_sizes(label_counts, _label_count(F.col("host"))), build_suffix_keys
        )
    )


def _label_count(host: Column) -> Column:
    return F.octet_length(host) - F.octet_length(F.replace(host, F.lit("."))) + 1


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
