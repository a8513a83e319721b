"""Pipeline that turns raw documents into packed training sequences using five ``fleetlens.llm`` stages.

Each stage takes the Spark session, the previous stage's full output and the source table directory. All stages except
the last preserve their input columns, including extra columns with any name. Every stage accepts an empty DataFrame,
and texts are never truncated.
"""

from __future__ import annotations

import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.decontamination import drop_contaminated
from fleetlens.llm.line_dedup import without_boilerplate
from fleetlens.llm.minhash import SimilarityConfig, drop_near_duplicates
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.quality import drop_low_quality
from fleetlens.llm.queries import read_table
from fleetlens.llm.runtime import steps
from fleetlens.llm.tokens import vocabulary_file
from fleetlens.storage import Folder, materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group. Duplicate rows are either all
    kept or all dropped.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources, and recompute ``n_chars``.

    Documents containing only boilerplate are dropped. Documents that were already null or empty are preserved, as are
    duplicate rows. Null sources count as a single source.
    """
    cleaned_df = without_boilerplate(docs, site="source", min_sites=10)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def minhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles, keeping the smallest id per cluster.

    Duplicate rows are reduced to one. Documents with no words or no id are excluded from clustering.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5 percent of the text overlaps the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its chunks with their positions in 2,048-token sequences.

    Null text is treated as empty. Duplicate rows and rows without an id are packed normally. Ties between chunks of
    equal length are broken by their values.
    """
    return pack_documents(
        docs, vocabulary_file("byte_bpe_50k.json"), capacity=2048, end_id=0
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("minhash_dedup", minhash_dedup),
    ("decontamination", decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, each reading the previous stage's Parquet output.

    Intermediate output is stored in the shared directory and deleted once the next stage is written. If ``work_dir``
    is set, it is checkpointed there instead, and an interrupted run resumes after its last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    if work_dir:
        return _run_with_checkpoints(spark, docs, sf_dir, work_dir)
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(steps(spark))(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _run_with_checkpoints(
    spark: SparkSession, docs: DataFrame, sf_dir: str, work_dir: str
) -> DataFrame:
    """Run pending stages, writing each attempt to its own directory. A marker file records the successful attempt."""
    checkpoint_dir = Folder(spark, work_dir)
    if checkpoint_dir.read_text("source") not in (None, sf_dir):
        raise FileExistsError(f"{work_dir} holds the stages of another corpus")
    checkpoint_dir.write_text("source", sf_dir)
    for name, stage in STAGES:
        if not checkpoint_dir.read_text(f"{name}.done"):
            attempt_id = f"{name}-{uuid.uuid4().hex}"
            with steps(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{attempt_id}")
            checkpoint_dir.write_text(f"{name}.done", attempt_id)
        docs = spark.read.parquet(
            f"{work_dir}/{checkpoint_dir.read_text(f'{name}.done')}"
        )
    return docs
