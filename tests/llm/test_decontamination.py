import random

import pytest

from cartlens.llm.decontamination import find_contamination
from tests.llm.brute_force import find_benchmark_matches, tokenize_words, mask_to_spans
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    odd_corpus,
    prose,
    with_clashing_columns,
)
from tests.support import create_df

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 2500])
def test_hits_match_brute_force_search(spark, automaton_bytes):
    rng = random.Random(0)
    items = [
        (item_id, prose(rng, count))
        for item_id, count in [(2, 40), (10, 13), (9, 12), (4, 3), (5, 80)]
    ]
    excerpts = [text[rng.choice([0, 9]) :].replace(" ", ", ") for _, text in items * 6]
    excerpt_docs = list(
        enumerate(
            (
                f"{prose(rng, rng.randrange(300))} «X» {text}. {prose(rng, 3)}"
                for text in excerpts
            ),
            100,
        )
    )
    items += [
        items[0],
        (11, items[0][1]),
        (None, "One!"),
        (6, None),
        (7, "?!"),
        (8, "la LA"),
    ]
    corpus = odd_corpus() + excerpt_docs + [(200, "la"), (201, "la")]

    result_df = find_contamination(
        documents(spark, corpus),
        create_df(spark, items, ITEMS_SCHEMA),
        automaton_bytes=automaton_bytes,
    )
    rows = result_df.collect()
    assert len(rows) == len(corpus) and {
        row.contaminated for row in rows if row.n_hit
    } == {True, False}
    for row in rows:
        mask, item_ids = find_benchmark_matches(row.text, items)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(mask),
            sum(mask),
            item_ids,
        )
        assert row.contaminated == (any(mask) and 20 * sum(mask) >= len(mask))
        assert [
            (span.first_word, span.first_word + span.n_words) for span in row.spans
        ] == mask_to_spans(mask)
        words = tokenize_words(row.text)
        assert [tokenize_words(row.text[s.start : s.end]) for s in row.spans] == [
            words[a:b] for a, b in mask_to_spans(mask)
        ]


def test_matches_questions_and_answers_separately_with_original_offsets(spark):
    # Synthetic benchmark item.
    items_df = create_df(
        spark,
        [(1, "Where is the café?", "By the river")],
        "item_id bigint, question string, answer string",
    )
    text = "\U0001f600 WHERE is... the café; nearby the river, or by\nthe River."
    row = find_contamination(
        documents(spark, [(1, text)]), items_df, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHERE is... the café",
        "by\nthe River",
    ]


def test_five_percent_threshold_is_inclusive(spark):
    docs_df = documents(spark, [(1, "key" + " x" * 19), (2, "key" + " x" * 20)])
    result_df = find_contamination(
        docs_df, create_df(spark, [(1, "key")], ITEMS_SCHEMA)
    )
    assert dict(result_df.select("doc_id", "contaminated").collect()) == {
        1: True,
        2: False,
    }


def test_handles_empty_tables_and_column_name_collisions(spark):
    docs_df = documents(spark, [(1, "a b")])
    items_df = create_df(spark, [(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(documents(spark, []), items_df).collect() == []
    assert find_contamination(docs_df, create_df(spark, [], ITEMS_SCHEMA)).select(
        "n_words", "n_hit"
    ).first() == (2, 0)
    result_df = find_contamination(
        with_clashing_columns(docs_df), with_clashing_columns(items_df)
    )
    assert_extra_columns_preserved(result_df, {"spans", "n_words"})
