"""Test peak disk usage while building a language model's n-gram counts."""

import random

from pyspark.sql import DataFrameWriter

from cartlens.llm.quality import evaluate_quality
from tests.llm.corpora import documents, prose
from tests.support import assert_rows_equal, to_sorted_rows


def test_batched_quality_evaluation_keeps_disk_usage_below_corpus_size(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(16)
    # Synthetic data: random prose with a few exact duplicates.
    texts = [prose(rng, 2000, 20_000) for _ in range(400)]
    docs_df = documents(spark, list(enumerate([*texts, *texts[:5], "", None])))
    single_pass_rows = to_sorted_rows(evaluate_quality(docs_df).drop("text"))
    original_write = DataFrameWriter.parquet
    disk_usage = []

    def write_and_record_disk_usage(*args, **kwargs):
        original_write(*args, **kwargs)
        disk_usage.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_disk_usage)
    monkeypatch.setattr("cartlens.workspace.shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr("cartlens.llm.kneser_ney._FEWEST_PARTS_PER_CORE", 0)
    assert_rows_equal(
        evaluate_quality(docs_df, block_tokens=100_000).drop("text"), single_pass_rows
    )
    assert max(disk_usage) < sum(len(text.encode()) for text in texts)
