"""Test preference pair formatting. All chat turns are synthetic."""

import random
from os.path import commonprefix

from cartlens.llm.preferences import (
    ChatTemplate,
    format_preferences,
    collect_conversations,
)
from tests.llm.corpora import assert_extra_columns_preserved, with_clashing_columns
from tests.support import create_df

TURNS_TYPE = "array<struct<role: string, text: string>>"
PAIRS_SCHEMA = f"pair_id int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def extract_trained_text(text, mask):
    flags = [run.trained for run in mask for _ in range(run.length)]
    return "".join(
        character for character, trained in zip(text, flags, strict=True) if trained
    )


def test_formats_preference_pair_with_custom_template(spark):
    prompt = [("system", "Be brief."), ("user", "2+2?")]
    chosen = [*prompt, ("assistant", "4")]
    rejected = [*prompt, ("assistant", "5"), ("user", "No")]
    pairs_df = spark.createDataFrame([(1, chosen, rejected)], PAIRS_SCHEMA)
    row = format_preferences(pairs_df, ChatTemplate("[", "] ", ";")).first()
    assert (row.prompt, row.n_prompt_turns, row.usable) == (
        "[system] Be brief.;[user] 2+2?;",
        2,
        True,
    )
    assert (row.chosen, row.chosen_mask) == ("[assistant] 4;", [(12, False), (2, True)])
    assert (
        row.rejected == "[assistant] 5;[user] No;"
        and extract_trained_text(row.rejected, row.rejected_mask) == "5;"
    )


def test_edge_case_pairs_match_reference_rendering(spark):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None]
    texts = ["a", "é\U0001f600\n", "", None]

    def generate_turns():
        return [
            (rng.choice(roles), rng.choice(texts)) if rng.random() < 0.9 else None
            for _ in range(rng.randrange(4))
        ]

    long_chat = [("user", "x"), ("assistant", "y")] * 10_000
    pairs = [
        (prefix + generate_turns(), prefix + generate_turns())
        for prefix in (generate_turns() for _ in range(300))
    ]
    pairs += [
        (None, None),
        (None, [("user", "a")]),
        (long_chat, long_chat[:-1] + [("assistant", "z" * 300_000)]),
        pairs[0],
    ]
    rows = format_preferences(
        spark.createDataFrame(
            [(n, *pair) for n, pair in enumerate(pairs)], PAIRS_SCHEMA
        )
    ).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        conversations = [
            [(t[0] or "unknown", t[1] or "") for t in turns or [] if t]
            for turns in pairs[row.pair_id]
        ]
        prompt = commonprefix(conversations)
        completions = [turns[len(prompt) :] for turns in conversations]
        assert (row.prompt, row.n_prompt_turns) == (render_chatml(prompt), len(prompt))
        assert row.usable == (
            bool(prompt)
            and all(
                completion and completion[0][0] == "assistant"
                for completion in completions
            )
        )
        for column, completion in zip(("chosen", "rejected"), completions):
            assistant_text = "".join(
                f"{text}<|im_end|>\n"
                for role, text in completion
                if role == "assistant"
            )
            assert (
                row[column],
                extract_trained_text(row[column], row[f"{column}_mask"]),
            ) == (render_chatml(completion), assistant_text)


def test_turns_are_deduplicated_and_ordered_deterministically(spark):
    rows = [
        (1, 10, "user", "c"),
        *[(1, 2, "user", "b")] * 2,
        (1, 2, None, "a"),
        (1, None, "system", None),
    ]
    turns_df = create_df(
        spark,
        [*rows, (None, 0, "user", "lost")],
        "conv_id bigint, turn bigint, role string, text string",
    )
    expected = [(1, [("system", None), (None, "a"), ("user", "b"), ("user", "c")])]
    assert collect_conversations(with_clashing_columns(turns_df)).collect() == expected
    assert (
        collect_conversations(
            turns_df.union(turns_df).union(turns_df).repartition(5)
        ).collect()
        == expected
    )


def test_handles_empty_tables_and_column_name_collisions(spark):
    assert format_preferences(spark.createDataFrame([], PAIRS_SCHEMA)).collect() == []
    pairs_df = with_clashing_columns(spark.createDataFrame([(1, [], [])], PAIRS_SCHEMA))
    assert_extra_columns_preserved(format_preferences(pairs_df), set())
