"""Test the Kneser-Ney model against a reference implementation, and its use in domain scoring and quality filtering."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull, lit

from cartlens.llm.domain_score import cross_entropy_difference
from cartlens.llm.kneser_ney import mean_losses
from cartlens.llm.quality import evaluate_quality
from tests.llm.brute_force import compute_base_counts
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    copied_corpus,
    documents,
    apply_random_edits,
    odd_corpus,
    prose,
    sliding_windows,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows_equal, create_df


class ReferenceKneserNeyModel:
    """Dictionary-based interpolated modified Kneser-Ney model with a vocabulary of ``size`` words."""

    def __init__(self, texts, order, size):
        self.order, self.size = order, size
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.after, self.discounts = defaultdict(dict), {}
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[length] = [
                0,
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        return sliding_windows([None] * (self.order - 1) + words_of(text), self.order)

    def probability(self, ngram):
        if not ngram:
            return 1 / self.size
        lower_order_prob = self.probability(ngram[1:])
        next_word_counts = self.after[ngram[:-1]]
        if not next_word_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_word_counts.get(ngram[-1], 0)
        discount_mass = sum(
            discounts[min(word_count, 3)] for word_count in next_word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def losses(self, text):
        return [-math.log(self.probability(ngram)) for ngram in self.ngrams(text)]


def generate_texts(seed, count, vocab_size=2000):
    rng = random.Random(seed)
    return [prose(rng, rng.randrange(80, 160), vocab_size) for _ in range(count)]


def compute_total_losses(spark, train_texts, eval_texts):
    """Return the total loss of each text in ``eval_texts`` under a trigram model trained on ``train_texts``."""
    rows = [(None, text) for text in train_texts] + list(enumerate(eval_texts))
    losses_df = mean_losses(
        create_df(spark, rows, "n long, text string"), [isnull("n")], 3, 5000
    ).where("row.n >= 0")
    return np.array(
        [row.n_tokens * row.losses[0] for row in sorted(losses_df.collect())]
    )


def test_held_out_losses_match_reference_model(spark):
    train_texts = generate_texts(0, 60)
    eval_texts = [train_texts[0], *generate_texts(1, 2)]
    reference_model = ReferenceKneserNeyModel(
        train_texts, 3, len(set(words_of(" ".join(train_texts + eval_texts)))) + 1
    )
    prefixes = [
        " ".join(words[: n + 1])
        for words in map(words_of, eval_texts)
        for n in range(len(words))
    ]
    totals = iter(compute_total_losses(spark, train_texts, prefixes))
    for text in eval_texts:
        token_losses = np.diff([0, *(next(totals) for _ in words_of(text))])
        assert token_losses == pytest.approx(reference_model.losses(text), abs=1e-3)


def test_next_word_probabilities_sum_to_one(spark):
    train_texts = generate_texts(0, 60, 50)
    # "new" is listed twice: it has the same unseen-word probability as the out-of-vocabulary entry, so it covers both.
    next_words = [*set(words_of(" ".join(train_texts))), "new", "new"]
    words = words_of(generate_texts(1, 1, 50)[0])
    eval_texts = [
        f"{first} {second} {last}"
        for first, second in sliding_windows(words, 2)
        for last in ["", *next_words]
    ]
    totals = compute_total_losses(spark, train_texts, eval_texts).reshape(
        -1, len(next_words) + 1
    )
    assert np.exp(totals[:, :1] - totals[:, 1:]).sum(axis=1) == pytest.approx(
        1, abs=1e-5
    )


def test_held_out_scoring_excludes_current_and_later_tokens(spark):
    other_texts = generate_texts(0, 60)
    words = words_of(generate_texts(1, 1)[0])[:15] * 2
    texts = [*other_texts, " ".join(words)]
    full_model = ReferenceKneserNeyModel(
        texts, 3, len(set(words_of(" ".join(texts)))) + 1
    )
    expected = []
    for n in range(len(words)):
        prefix_model = ReferenceKneserNeyModel(
            [*other_texts, " ".join(words[:n])], 3, full_model.size
        )
        prefix_model.discounts = full_model.discounts
        expected.append(prefix_model.losses(texts[-1])[n])
    losses_df = mean_losses(
        documents(spark, list(enumerate(texts))), [lit(True)], 3, 1500, held_out=True
    )
    assert losses_df.where("row.doc_id = 60").collect()[0].losses == pytest.approx(
        [np.mean(expected)], abs=1e-3
    )


@pytest.mark.parametrize(
    "block_tokens", [100_000, 1500], ids=["the models in one part", "in several"]
)
def test_cross_entropy_difference_matches_reference_models(spark, block_tokens):
    general_texts = generate_texts(2, 60)
    domain_texts = [text.replace("1", "x") for text in generate_texts(3, 50)]
    corpus = general_texts + domain_texts[:10]
    target = domain_texts[10:]
    vocab_size = len(set(words_of(" ".join(corpus + target)))) + 1
    models = ReferenceKneserNeyModel(target, 2, vocab_size), ReferenceKneserNeyModel(
        corpus, 2, vocab_size
    )
    input_dfs = (documents(spark, list(enumerate(texts))) for texts in (corpus, target))
    ranked_rows = sorted(
        cross_entropy_difference(*input_dfs, block_tokens=block_tokens).collect(),
        key=lambda row: row.score,
    )
    for row in ranked_rows:
        target_loss, corpus_loss = (
            np.mean(model.losses(corpus[row.doc_id])) for model in models
        )
        assert row[2:] == pytest.approx(
            (target_loss, corpus_loss, target_loss - corpus_loss), abs=1e-3
        )
    assert len(ranked_rows) == 70 and {row.doc_id for row in ranked_rows[:10]} == set(
        range(60, 70)
    )


def test_rare_target_terms_score_better_than_gibberish(spark):
    # Synthetic data: more frequent words than fit in 16-bit IDs, plus equal numbers of rare terms and random strings.
    common_words = " ".join(f"w{i}" for i in range(70_000))
    rare_terms, gibberish = (
        " ".join(f"{stem}{i}" for i in range(30)) for stem in ("term", "zqx")
    )
    docs_df = documents(
        spark, list(enumerate([rare_terms, gibberish, common_words, common_words]))
    )
    target_df = documents(spark, list(enumerate([rare_terms, common_words])))
    scores = dict(
        cross_entropy_difference(docs_df, target_df).select("doc_id", "score").collect()
    )
    assert scores[0] < scores[1] - 1


def test_domain_scoring_handles_edge_cases_and_empty_tables(spark):
    empty_df = documents(spark, [])
    rows = cross_entropy_difference(
        with_clashing_columns(documents(spark, odd_corpus())), empty_df
    ).collect()
    expected = [
        (doc_id, len(words_of(text)), not words_of(text))
        for doc_id, text in odd_corpus()
    ]
    assert_rows_equal(
        [(row.doc_id, row.n_tokens, row.score is None) for row in rows], expected
    )
    assert all(math.isfinite(row.score) for row in rows if row.n_tokens)
    assert cross_entropy_difference(empty_df, empty_df).collect() == []


def test_base_counts_match_brute_force(spark):
    words = [f"u{i}" for i in range(100)]
    boundary_cases = [
        words[:19],
        words[:20],
        words[:15] * 2 + words[30:],
        words[:15] * 2 + words[31:],
    ]
    rows = (
        odd_corpus()
        + copied_corpus()
        + [(n, " ".join(tokens)) for n, tokens in enumerate(boundary_cases)]
    )
    rows.append((50, "a <b>\n \n \na <b>\na <b>\r\n#*$%&|\na <b>"))
    quality_df = evaluate_quality(with_clashing_columns(documents(spark, rows)))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_rows_equal(
        quality_df.select("doc_id", *metric_columns),
        [(doc_id, *compute_base_counts(text)) for doc_id, text in rows],
    )
    assert quality_df.where(
        "kept IS NULL OR kept AND base_failed OR (perplexity IS NULL) != (n_words = 0)"
    ).isEmpty()
    assert_extra_columns_preserved(quality_df, {"n_words", "kept"})


def test_perplexity_bounds_are_per_language_and_keep_duplicated_prose(spark):
    rng = random.Random(6)

    def generate_gibberish():
        return " ".join(f"z{rng.randrange(10**9)}" for _ in range(200))

    # Synthetic low-quality documents: random strings, and keyword stuffing with a few varying words.
    keyword_spam = " ".join(f"buy buy buy buy buy buy A{i}" for i in range(2, 90, 3))
    rows = [
        ("good", text, "en")
        for text in generate_texts(7, 200) + generate_texts(8, 1) * 40
    ]
    rows += [("junk", generate_gibberish(), "en"), ("junk", keyword_spam, "en")] + [
        ("usual", generate_gibberish(), None) for _ in range(20)
    ]
    quality_df = evaluate_quality(
        create_df(spark, rows, "kind string, text string, lang string")
    )
    assert quality_df.where("base_failed").isEmpty()
    assert_rows_equal(
        quality_df.select("kind", "kept").distinct(),
        [("good", True), ("junk", False), ("usual", True)],
    )


def test_separates_prose_from_duplicated_gibberish_in_low_resource_language(spark):
    rng = random.Random(14)
    # Synthetic data: 5,000 words that are each more frequent than any low-resource word, plus random strings.
    high_resource = [
        ("large", " ".join(f"big{n}" for n in rng.sample(range(5000), 5000)), "en")
        for _ in range(60)
    ]
    low_resource = [
        ("prose", " ".join(f"tiny{rng.randrange(50)}" for _ in range(40)), "xx")
        for _ in range(30)
    ]
    gibberish = [
        ("junk", " ".join(f"z{rng.randrange(10**9)}" for _ in range(40)), "xx")
    ] * 3
    quality_df = evaluate_quality(
        create_df(
            spark,
            high_resource + low_resource + gibberish,
            "kind string, text string, lang string",
        )
    )
    assert_rows_equal(
        quality_df.select("kind", "kept").distinct(),
        [("large", True), ("prose", True), ("junk", False)],
    )


def test_kept_flag_matches_reported_perplexity_bounds(spark):
    rng = random.Random(12)
    # Synthetic low-quality documents: short prose with an increasing share of random strings, and keyword stuffing.
    noisy_texts = [
        " ".join([prose(rng, 24 - n), *(f"#{rng.random()}" for _ in range(n))])
        for n in range(24)
    ]
    keyword_spam = [
        " ".join(f"buy buy buy buy buy buy #{rng.random()}" for _ in range(n))
        for n in range(3, 9)
    ]
    rows = [
        (text, "en") for text in generate_texts(13, 200) + noisy_texts + keyword_spam
    ]
    quality_rows = evaluate_quality(
        create_df(spark, rows, "text string, lang string")
    ).collect()
    above_max = {
        row.text for row in quality_rows if row.perplexity > row.max_perplexity
    }
    below_min = {
        row.text
        for row in quality_rows
        if row.perplexity < row.min_perplexity and not row.varied
    }
    assert {row.text for row in quality_rows if not row.kept} == above_max | below_min
    assert set() < above_max <= set(noisy_texts) and set() < below_min <= set(
        keyword_spam
    )


def test_near_duplicates_do_not_skew_perplexity_bounds(spark):
    rng, [base_text] = random.Random(9), generate_texts(10, 1)
    texts = generate_texts(11, 100) + [
        apply_random_edits(rng, base_text, 1) for _ in range(300)
    ]
    docs_df = create_df(
        spark, [(text, "en") for text in texts], "text string, lang string"
    )
    assert evaluate_quality(docs_df).where("NOT kept").isEmpty()


def test_evaluate_quality_handles_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_batched_scoring_matches_single_pass_and_cleans_up_model_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cartlens.workspace.shared_folder", lambda _: str(tmp_path))
    docs_df = documents(spark, list(enumerate([*generate_texts(15, 40), None])))

    def compute_losses():
        losses_df = mean_losses(docs_df, [lit(True)], 3, 300, held_out=True)
        return losses_df.select("row.doc_id", "n_tokens", col("losses")[0])

    single_pass_df = compute_losses()
    assert [path.name.rpartition("-")[0] for path in tmp_path.glob("cartlens/*")] == [
        "mean-losses"
    ]
    monkeypatch.setattr("cartlens.llm.kneser_ney._FEWEST_PARTS_PER_CORE", 0)
    assert_rows_equal(compute_losses(), single_pass_df)
    assert [path.name.rpartition("-")[0] for path in tmp_path.glob("cartlens/*")] == [
        "mean-losses"
    ] * 5


def test_target_ids_are_not_broadcast(spark, monkeypatch, capsys):
    def explain_and_compute_losses(texts_df, *args):
        texts_df.explain()
        return mean_losses(texts_df, *args)

    monkeypatch.setattr(
        "cartlens.llm.domain_score.mean_losses", explain_and_compute_losses
    )
    docs_df = documents(spark, [(0, "a b a b"), (1, "c d c d")])
    scores = dict(
        cross_entropy_difference(docs_df, spark.range(1).toDF("doc_id"))
        .select("doc_id", "score")
        .collect()
    )
    assert scores[0] < scores[1] and "Broadcast" not in capsys.readouterr().out
