"""Small synthetic corpora for testing the text operators."""

import random
import re
from itertools import cycle

import duckdb
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SORT_LAST = float("inf")

# Names that collide with the operators' internal or output columns, and names that need special quoting.
CLASHING_COLUMNS = [
    "row",
    "shard",
    "receiver",
    "spans",
    "N_WORDS",
    "size",
    "kept",
    "count",
    "hash",
    "chunk",
    "a.b",
    "c`d",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def sliding_windows(tokens, window_size):
    tokens = tokens if isinstance(tokens, bytes) else tuple(tokens)
    return [
        tokens[start : start + window_size]
        for start in range(len(tokens) - window_size + 1)
    ]


def prose(rng, n_words, vocab_size=400):
    """Generate random text with skewed word frequencies and occasional line breaks."""
    words = (
        f"{'wéA'[n % 3]}{n}"
        for n in (int(vocab_size ** rng.random()) for _ in range(n_words))
    )
    return "".join(word + rng.choice(" " * 9 + "\n") for word in words).rstrip()


def apply_random_edits(rng, text, n_edits):
    parts = text.split(" ")
    for _ in range(n_edits):
        parts[rng.randrange(len(parts))] = f"edit{rng.randrange(10**6)}"
    return " ".join(parts)


def copied_corpus(seed=0):
    """Return (id, text) pairs with random ids, exact and near duplicates, and a passage shared by a third of them."""
    rng = random.Random(seed)
    shared_passage = prose(rng, 30)
    base_text = prose(rng, 90)
    texts = [prose(rng, rng.randrange(1, 120)) for _ in range(40)]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randrange(3)) for _ in range(30)
    ]
    texts += [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(30)]
    texts += [
        f"{prose(rng, rng.randrange(20), 5)} {shared_passage} {prose(rng, rng.randrange(20), 5)}"
        for _ in range(50)
    ]
    return list(zip(rng.sample(range(-1000, 10**12), len(texts)), texts))


def odd_corpus():
    """Return (id, text) pairs with nulls, empty and very long texts, unusual characters, and duplicate ids and rows."""
    rng = random.Random(1)
    long_text = prose(rng, 30_000)
    shared_text = prose(rng, 60)
    null_id_text = prose(rng, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f\n\n"),
        (4, "one"),
        (5, "ONE"),
        (6, long_text),
        (7, f"start {long_text[50_000:51_000]} end"),
        (8, "a" * 3000),
        (9, "a" * 50),
        (10, "la " * 400),
        (11, "la\t" * 13),
        (12, "\0" * 70 + " non breaking   É\U0001f600 \x1c\x85 " * 12),
        (13, "\0" * 60 + " non breaking   É\U0001f601 \x1c\x85 " * 12),
        (14, shared_text),
        (14, shared_text),
        (14, f"{shared_text} more"),
        (15, shared_text.replace(" ", "  ")),
        (None, shared_text),
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
    ]


def documents(spark, pairs):
    """Create a multi-partition documents DataFrame from (id, text) pairs."""
    lang_source_pairs = cycle([("en", "a"), ("de", "b"), (None, None)])
    rows = [
        (doc_id, text, *next(lang_source_pairs), None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_clashing_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def assert_extra_columns_preserved(result_df, output_columns):
    """Assert that the clashing columns pass through unchanged, except those replaced by ``output_columns``."""
    [first_row] = result_df.limit(1).toArrow().to_pylist()
    assert all(
        (first_row.get(name) == "extra") == (name.lower() not in output_columns)
        for name in CLASHING_COLUMNS
    )
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)


def run_corpus_sql(corpus_dir, sql):
    """Run a DuckDB query against a corpus directory and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
