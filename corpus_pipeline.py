"""Five-stage pipeline from raw documents to a training mix. Each stage's output is materialized for the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, posexplode, when

from cartlens.llm.decontamination import find_contamination
from cartlens.llm.frames import store
from cartlens.llm.jaccard_join import drop_near_duplicates
from cartlens.llm.jobs import read_corpus_table, standard_mix
from cartlens.llm.line_dedup import remove_repeated_lines
from cartlens.llm.quality import evaluate_quality
from cartlens.llm.words import WHITE_SPACE

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules (including null and empty ones) or per-language thresholds."""
    return evaluate_quality(docs.select(*COLUMNS)).where("kept").select(*COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line blocks and update ``n_chars``. Drop a document only if this removes all its words."""
    is_unchanged = col("n_removed_lines") == 0
    deduped = remove_repeated_lines(docs.select(*COLUMNS)).where(
        is_unchanged | col("text").rlike(f"[^{WHITE_SPACE}]")
    )
    return deduped.withColumn(
        "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
    ).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 5% or more of the text matches the ``benchmark`` table in ``sf_dir``."""
    scored = find_contamination(
        docs.select(*COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return scored.where(~col("contaminated")).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the standard mix: one row each time a document is sampled, with its ``size`` in words and ``epoch``."""
    exploded_samples = posexplode("drawn_for").alias("epoch", "drawn_for")
    return (
        standard_mix(docs.select(*COLUMNS))
        .select(*COLUMNS, "size", exploded_samples)
        .drop("drawn_for")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a corpus directory.

    Stages ignore extra columns and return empty output for empty input. Nulls, ties and duplicate rows are handled
    as documented by each stage's operator.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = store(transform(spark, docs, sf_dir), stage_name)
    return docs
