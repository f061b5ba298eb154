"""Format chosen and rejected conversations for preference training. Everything here runs in the JVM."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from cartlens.llm.frames import pack_rows, unpack_rows


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``before_role``, role, ``after_role``, text and ``after_text``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def heading(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.after_text))

    def render(self, turns: Column) -> Column:
        return array_join(
            transform(turns, lambda turn: concat(self.heading(turn), self.body(turn))),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Build a run-length encoded loss mask over the rendered turns.

        Each run covers ``length`` code points. Only the bodies of ``trained_role`` turns are marked ``trained``.
        """

        def build_run(text: Column, trained: Column) -> Column:
            return struct(length(text).alias("length"), trained.alias("trained"))

        def build_turn_mask(turn: Column) -> Column:
            is_response = turn["role"] == self.trained_role
            return array(
                build_run(self.heading(turn), lit(False)),
                build_run(self.body(turn), is_response),
            )

        return flatten(transform(turns, build_turn_mask))


def collect_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one ``turns`` array per conversation.

    Rows are deduplicated, starting map-side before the single shuffle. Turns with a null number sort first, and ties
    are broken by role and text. Rows with a null ``conv_id`` are dropped.
    """
    conversations = turns.where(col("conv_id").isNotNull()).groupBy("conv_id")
    sorted_turns = sort_array(collect_set(struct("turn", "role", "text")))
    return conversations.agg(
        transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias("turns")
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split each pair of ``chosen`` and ``rejected`` conversations into a shared prompt and two completions.

    Both inputs are arrays of ``role`` and ``text``. Their longest common prefix, ``n_prompt_turns`` turns long, is
    rendered once as ``prompt``. ``chosen`` and ``rejected`` are replaced by their rendered completions, with
    ``chosen_mask`` and ``rejected_mask`` as in ``ChatTemplate.mask``; the prompt is never trained on. A pair is
    ``usable`` if it has a prompt and both completions start with a turn of the trained role. It is not usable if the
    conversations are identical or one is a prefix of the other.

    Each row is formatted independently, without a shuffle and in time linear in its size. Null conversations and null
    texts are treated as empty, null turns are skipped, and null roles default to the template's ``missing_role``.
    """

    def normalize_turns(col_name: str) -> Column:
        def fill_nulls(turn: Column) -> Column:
            role = coalesce(turn["role"], lit(template.missing_role))
            return struct(
                role.alias("role"), coalesce(turn["text"], lit("")).alias("text")
            )

        return coalesce(
            transform(F.filter(col_name, lambda turn: turn.isNotNull()), fill_nulls),
            array(),
        )

    matches = zip_with("chosen", "rejected", lambda left, right: left.eqNullSafe(right))
    rows = pack_rows(
        pairs, chosen=normalize_turns("chosen"), rejected=normalize_turns("rejected")
    )
    rows = rows.withColumn(
        "n_prompt_turns",
        array_position(array_append(matches, False), False).cast("int") - 1,
    )

    n_prompt_turns = col("n_prompt_turns")
    chosen, rejected = (
        F.slice(col_name, n_prompt_turns + 1, size(col_name))
        for col_name in ("chosen", "rejected")
    )
    starts_with_response = [
        get(turns, 0)["role"].eqNullSafe(template.trained_role)
        for turns in (chosen, rejected)
    ]
    formatted = rows.select(
        "row",
        n_prompt_turns,
        template.render(F.slice("chosen", 1, n_prompt_turns)).alias("prompt"),
        template.render(chosen).alias("chosen"),
        template.render(rejected).alias("rejected"),
        template.mask(chosen).alias("chosen_mask"),
        template.mask(rejected).alias("rejected_mask"),
        (
            (n_prompt_turns > 0) & starts_with_response[0] & starts_with_response[1]
        ).alias("usable"),
    )
    return unpack_rows(formatted)
