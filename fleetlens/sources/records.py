"""Split delimited text into records in parallel, even when quoted fields contain line breaks.

Spark splits files at line breaks, so a task cannot know whether its first line starts inside quotes. Each task
therefore evaluates both start states for every chunk of its lines. Quote parity is then propagated across chunks to
resolve the actual state. Only multiline records are shuffled for reassembly.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.storage import materialize
from fleetlens.workers import Batches, map_batches

# For each chunk start state (0 = outside quotes, 1 = inside): whether the line ends inside quotes, and the line number
# where its record starts, or null if it starts in an earlier chunk.
_QUOTE_STATE_SCHEMA = "open_0 boolean, began_0 bigint, open_1 boolean, began_1 bigint"
_LINE_SCHEMA = f"""
    file bigint, split bigint, piece bigint, number bigint, line string, is_first boolean, is_last boolean, {_QUOTE_STATE_SCHEMA}"""


def read_records(
    spark: SparkSession, path: str, separator: str, line_sep: str = "\n"
) -> DataFrame:
    """Read the raw text of each non-blank ``record``, with ``is_first`` flagging the first record in each file.

    A record's trailing carriage return is stripped. A quote opens a quoted field only at the start of the field.
    """
    line = F.col("value")
    scanned_df = spark.read.text(path, lineSep=line_sep).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        line.alias("line"),
        _ends_in_quotes(line, separator).alias("from_outside"),
        _ends_in_quotes(F.concat(F.lit('"'), line), separator).alias("from_inside"),
    )
    lines_df = materialize(map_batches(scanned_df, _scan_quote_states, _LINE_SCHEMA))
    lines_df = lines_df.join(
        _resolve_chunk_start_states(lines_df.filter("is_last")),
        ["file", "split", "piece"],
    )

    is_single_line = ~_select_by_quote_state("open") & _select_by_quote_state(
        "began"
    ).eqNullSafe(F.col("number"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "number", "line")))
    multiline_groups = lines_df.filter(~is_single_line).groupBy(
        "file", F.coalesce(_record_start(), "carried")
    )
    record_text = F.array_join(sorted_lines["line"], line_sep)
    merged_df = multiline_groups.agg(
        record_text.alias("line"), F.bool_or("is_first").alias("is_first")
    )
    records_df = (
        lines_df.filter(is_single_line)
        .select("line", "is_first")
        .union(merged_df.select("line", "is_first"))
    )
    return records_df.select(
        F.regexp_replace("line", r"\r\z", "").alias("record"), "is_first"
    ).filter("record != ''")


def _ends_in_quotes(line: Column, separator: str) -> Column:
    delimiter = rf"\x{{{ord(separator):x}}}"
    open_field = '"(?>[^"]+|"")*+'
    return line.contains('"') & line.rlike(
        rf'\A(?>(?>{open_field}"|(?!"))[^{delimiter}]*+{delimiter})*+{open_field}\z'
    )


def _scan_quote_states(batches: Batches) -> Batches:
    """Compute each line's quote states per chunk. A chunk (``piece``) is one file split's lines within one batch."""
    split_key, offset, needs_first = None, 0, False
    for batch in batches:
        files = batch["file"].to_numpy()
        splits = batch["split"].to_numpy()
        boundaries = (
            np.flatnonzero((files[1:] != files[:-1]) | (splits[1:] != splits[:-1])) + 1
        )
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            if split_key != (files[start], splits[start]):
                split_key = (files[start], splits[start])
                offset = 0
                needs_first = splits[start] == 0
            chunk = batch[start:stop]
            line_numbers = np.arange(offset, offset + stop - start)
            first_idx = (
                pc.index(
                    pc.match_substring_regex(chunk["line"], r"[^\r]"), True
                ).as_py()
                if needs_first
                else -1
            )
            columns = {
                "file": chunk["file"],
                "split": chunk["split"],
                "piece": np.full(len(chunk), offset),
                "number": line_numbers,
                "line": chunk["line"],
                "is_first": line_numbers == offset + first_idx,
                "is_last": line_numbers == line_numbers[-1],
            }
            for state in (0, 1):
                in_quotes = _in_quotes_after_lines(chunk, state)
                start_lines = np.maximum.accumulate(
                    np.where(np.append(state, in_quotes[:-1]), -1, line_numbers)
                )
                columns |= {
                    f"open_{state}": in_quotes,
                    f"began_{state}": pa.array(start_lines, mask=start_lines < 0),
                }
            yield pa.record_batch(columns)
            offset = offset + len(chunk)
            needs_first = needs_first and first_idx < 0


def _in_quotes_after_lines(chunk: pa.RecordBatch, starts_inside: int) -> np.ndarray:
    """Return whether each line of the chunk ends inside quotes.

    Each line preserves the quote state, toggles it, or resets it to a fixed value regardless of the prior state.
    """
    outside, inside = (
        chunk[name].to_numpy(zero_copy_only=False)
        for name in ("from_outside", "from_inside")
    )
    parity = np.logical_xor.accumulate(outside & ~inside)
    last_reset_idx = np.maximum.accumulate(
        np.where(outside == inside, np.arange(len(chunk)), -1)
    )
    return np.append(outside ^ parity, bool(starts_inside))[last_reset_idx] ^ parity


def _resolve_chunk_start_states(last_lines_df: DataFrame) -> DataFrame:
    """Resolve whether each chunk ``starts_inside`` quotes, and the start position of the record ``carried`` into it."""
    prior_chunks = (
        Window.partitionBy("file")
        .orderBy("split", "piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outside = F.col("open_0")
    inside = F.col("open_1")
    parity = F.col("parity")
    last_reset_state = F.last(
        F.when(outside == inside, outside != parity), ignorenulls=True
    ).over(prior_chunks)
    return (
        last_lines_df.withColumn(
            "parity", F.count_if(outside & ~inside).over(prior_chunks) % 2 == 1
        )
        .withColumn(
            "starts_inside", F.coalesce(last_reset_state, F.lit(False)) != parity
        )
        .withColumn(
            "carried", F.last(_record_start(), ignorenulls=True).over(prior_chunks)
        )
        .select("file", "split", "piece", "starts_inside", "carried")
    )


def _select_by_quote_state(prefix: str) -> Column:
    return F.when(F.col("starts_inside"), F.col(f"{prefix}_1")).otherwise(
        F.col(f"{prefix}_0")
    )


def _record_start() -> Column:
    start_line = _select_by_quote_state("began")
    return F.when(start_line.isNotNull(), F.array("split", start_line))
