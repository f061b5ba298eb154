"""Test the corpus-level jobs and the pipeline on the sample corpus."""

import base64
import hashlib
import re
from collections import defaultdict
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartlens.llm import jobs, jobs_sql
from cartlens.llm.frames import store
from tests.llm.brute_force import (
    tokenize_words,
    compute_duplicate_masks,
    brute_force_shingle_clusters,
    mask_to_spans,
)
from tests.llm.corpora import (
    documents,
    odd_corpus,
    run_corpus_sql,
    sliding_windows,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows_equal, create_df, to_sorted_rows


@pytest.fixture(scope="module")
def sample(data_dir):
    return f"{data_dir}/sf0.01"


def table(source_dir, name, *columns):
    return to_sorted_rows(
        pq.read_table(f"{source_dir}/{name}.parquet", columns=list(columns))
    )


@pytest.mark.parametrize(
    "name", ["repeated_word_report", "contamination_report", "near_duplicate_report"]
)
def test_job_matches_reference_sql(spark, sample, name):
    actual = getattr(jobs, name)(spark, sample).toArrow()
    expected = run_corpus_sql(sample, getattr(jobs_sql, name.upper()))
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_rows_equal(actual, expected)


def test_repeated_byte_report_hashes_retained_bytes(spark, sample):
    rows = table(sample, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), mask in zip(
        rows, compute_duplicate_masks(rows, str.encode, 50)
    ):
        retained = bytes(
            byte for byte, removed in zip(text.encode(), mask) if not removed
        )
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                len(mask_to_spans(mask)),
                hashlib.sha256(retained).hexdigest(),
            )
        )
    assert_rows_equal(jobs.repeated_byte_report(spark, sample), expected)


def test_perplexity_filter_agrees_with_held_out_labels(spark, sample):
    kept_by_id = dict(
        jobs.quality_report(spark, sample)
        .where("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    labels = table(sample, "labels", "doc_id", "quality")
    bad_keep_rate, good_keep_rate = (
        np.mean(
            [
                kept_by_id[doc_id]
                for doc_id, quality in labels
                if quality == label and doc_id in kept_by_id
            ]
        )
        for label in (0, 1)
    )
    assert bad_keep_rate < 0.2 and good_keep_rate > 0.99


def test_good_documents_score_lower_than_bad_ones(spark, sample):
    scores = dict(
        jobs.likeness_to_good_documents(spark, sample)
        .select("doc_id", "score")
        .collect()
    )
    labels = table(sample, "labels", "doc_id", "quality")
    bad_scores, good_scores = (
        [scores[doc_id] for doc_id, quality in labels if quality == label]
        for label in (0, 1)
    )
    assert (
        len(scores) == len(table(sample, "documents", "doc_id"))
        and np.less.outer(good_scores, bad_scores).mean() > 0.99
    )


def test_default_mix_respects_weights_and_caps(spark, sample):
    rows_by_source = defaultdict(list)
    for row in jobs.mix_report(spark, sample).collect():
        rows_by_source[row.source, row.source_size, row.target].append(row)
    weighted_sources = list(zip(sorted(rows_by_source), cycle((3, 1, 2))))
    tokens_per_weight = max(
        target / weight for (_, _, target), weight in weighted_sources
    )
    assert sum(target for _, _, target in rows_by_source) == pytest.approx(
        1.5 * sum(size for _, size, _ in rows_by_source)
    )
    for (source, size, target), weight in weighted_sources:
        rows = rows_by_source[source, size, target]
        assert size == sum(row.size for row in rows) and target == pytest.approx(
            min(tokens_per_weight * weight, 2 * size)
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)


def test_mix_report_does_not_shuffle_text(spark, sample, capsys):
    jobs.mix_report(spark, sample).explain()
    assert " AS row#" not in capsys.readouterr().out


def test_all_pages_round_trip_through_archives(spark, sample):
    pages = table(sample, "pages", "page_id", "html")
    last_id_by_html = {html: page_id for page_id, html in pages}
    expected = []
    for page_id, html in pages:
        record_fields = (
            ("response", None)
            if last_id_by_html[html] == page_id
            else ("revisit", last_id_by_html[html])
        )
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        expected.append((page_id, len(html.encode()), digest, *record_fields))
    assert_rows_equal(jobs.archived_pages(spark, sample), expected)


def test_line_deduplication_avoids_python_udfs_and_cross_joins(spark, sample, capsys):
    jobs.texts_without_repeated_lines(spark, sample).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_every_pipeline_stage_takes_effect(spark, sample):
    docs_df = jobs.read_corpus_table(spark, sample, "documents")
    dtypes = docs_df.dtypes
    snapshots = [dict(docs_df.select("doc_id", "text").collect())]
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(run_stage(spark, docs_df, sample), name)
        assert (
            docs_df.dtypes == dtypes
            and docs_df.where("n_chars != length(text)").isEmpty()
        )
        snapshots.append(dict(docs_df.select("doc_id", "text").collect()))
    raw, filtered, line_deduped, doc_deduped, decontaminated = snapshots
    assert (
        filtered.items() < raw.items()
        and line_deduped.keys() < filtered.keys()
        and line_deduped.items() - filtered.items()
    )
    assert doc_deduped.keys() == {
        canonical_id
        for _, _, canonical_id in brute_force_shingle_clusters(
            list(line_deduped.items()), 5, 0.8
        )
    }

    benchmark_ngrams = {
        ngram
        for (item,) in table(sample, "benchmark", "text")
        for ngram in sliding_windows(tokenize_words(item), 13)
    }
    matched_ids = {
        doc_id
        for doc_id, text in doc_deduped.items()
        if benchmark_ngrams.intersection(sliding_windows(tokenize_words(text), 13))
    }
    assert set() < doc_deduped.keys() - decontaminated.keys() <= matched_ids

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample).collect()
    assert all(
        decontaminated[row.doc_id] == row.text and row.epoch in (0, 1)
        for row in mixed_rows
    )
    assert sum(row.size for row in mixed_rows) == pytest.approx(
        1.5 * sum(map(len, map(words_of, decontaminated.values()))), rel=0.02
    )


@pytest.mark.parametrize("corpus", [list, odd_corpus], ids=["empty", "odd"])
def test_every_stage_handles_edge_cases_and_column_name_collisions(
    spark, tmp_path, corpus
):
    create_df(spark, [(1, "one")], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = with_clashing_columns(documents(spark, corpus()))
    dropped_ids_by_stage = {
        "quality_rules": {1, 2, 3, 4, 5, 8, 9, 10, 11, 12, 13},
        "line_dedup": set(),
        "near_duplicates": {5, 11, 15},
        "decontamination": {4, 5},
    }
    for name, run_stage in corpus_pipeline.STAGES:
        result_df = run_stage(spark, docs_df, str(tmp_path))
        input_ids = {doc_id for doc_id, _ in corpus()}
        output_ids = {row.doc_id for row in result_df.collect()}
        if name in dropped_ids_by_stage:
            assert (
                result_df.columns == corpus_pipeline.COLUMNS
                and output_ids == input_ids - dropped_ids_by_stage[name]
            )
        else:
            assert output_ids <= input_ids - {1, 2, 3} and bool(output_ids) == bool(
                input_ids
            )
