"""Jobs that run the operators on a corpus folder with standard settings, each returning one row per input row.

Reports contain digests instead of full text, which makes them cheap to store and to compare between runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from cartlens.llm.decontamination import find_contamination
from cartlens.llm.domain_score import cross_entropy_difference
from cartlens.llm.jaccard_join import JaccardJoin
from cartlens.llm.line_dedup import remove_repeated_lines
from cartlens.llm.mixing import mix_sources
from cartlens.llm.quality import evaluate_quality
from cartlens.llm.quotas import Source
from cartlens.llm.substring_dedup import remove_repeated_words
from cartlens.llm.suffix_dedup import remove_repeated_bytes
from cartlens.llm.warc import PAGE_ID, REFERS_TO_PAGE_ID, read_warc, write_warc
from cartlens.llm.words import normalise_whitespace
from cartlens.workspace import make_unique_path


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` from a corpus folder."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def _texts(spark: SparkSession, source: str) -> DataFrame:
    return read_corpus_table(spark, source, "documents").select("doc_id", "text")


def repeated_word_report(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each document after removing 13-word sequences that occur in earlier documents."""
    kept_sha256 = sha2(normalise_whitespace(col("text")), 256).alias("kept_sha256")
    return remove_repeated_words(_texts(spark, source)).select(
        "doc_id", "n_words", "n_removed", kept_sha256
    )


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's base counts, its perplexity, and whether it passes the quality filters."""
    quality_df = evaluate_quality(
        read_corpus_table(spark, source, "documents").select("doc_id", "text", "lang")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def repeated_byte_report(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings that occur in earlier documents."""
    n_spans = size("spans").cast("long").alias("n_spans")
    kept_sha256 = sha2("kept_bytes", 256).alias("kept_sha256")
    return remove_repeated_bytes(_texts(spark, source)).select(
        "doc_id", "n_bytes", "n_removed", n_spans, kept_sha256
    )


def texts_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with previously seen blocks of lines removed."""
    return remove_repeated_lines(_texts(spark, source))


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matching items."""
    return find_contamination(
        _texts(spark, source), read_corpus_table(spark, source, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Build a 1.5-epoch mix that uses each document at most twice. Source weights cycle through 3, 1, 2 in order."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, int]:
        return dict(zip(sources, cycle((3, 1, 2))))

    return mix_sources(docs, assign_weights, epochs=1.5, max_epochs=2)


def mix_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, along with its source's size and target."""
    mixed_df = standard_mix(
        read_corpus_table(spark, source, "documents").select("doc_id", "text", "source")
    )
    quota_cols = (
        col("quotas")[0][name].alias(name) for name in ("source_size", "target")
    )
    return mixed_df.select("doc_id", "size", *quota_cols, "taken", "source")


def likeness_to_good_documents(spark: SparkSession, source: str) -> DataFrame:
    """Score each document by cross-entropy difference, using all documents labelled ``quality = 1`` as the target."""
    target_ids = (
        read_corpus_table(spark, source, "labels").where("quality = 1").select("doc_id")
    )
    return cross_entropy_difference(_texts(spark, source), target_ids)


def archived_pages(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata."""
    folder = folder or make_unique_path(spark, "warc")
    write_warc(read_corpus_table(spark, source, "pages"), folder)
    page_id, refers_to = (
        col("headers")[name.lower()].cast("long")
        for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    return read_warc(spark, folder).select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.9."""
    return JaccardJoin(_texts(spark, source), width=3, threshold=0.9).groups()
