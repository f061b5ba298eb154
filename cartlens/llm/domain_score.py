"""Domain relevance scoring by cross-entropy difference between target and background models (Moore and Lewis, 2010)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartlens.llm.kneser_ney import mean_losses


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, order: int = 2, block_tokens: int = 500_000
) -> DataFrame:
    """Score each document by its mean per-token loss under a ``target`` model minus its loss under a ``docs`` model.

    Lower scores mean greater similarity to the target. ``target`` either provides its own ``text`` column or, without
    one, selects a subset of ``docs`` by ``doc_id``. Both models are Kneser-Ney models of the same order, with a shared
    vocabulary of every word in either corpus. N-grams are not pruned, so the models grow with the data and stay
    distributed. Each task processes about ``block_tokens`` tokens at a time, which does not affect the result.

    Returns ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` (in nats) and ``score`` for every row,
    regardless of its id or length; other columns are ignored. Duplicate rows are counted each time. Null text has no
    tokens, and rows without tokens get null losses and a null score. An empty target yields a uniform model.
    """
    doc_id = col("doc_id").cast("long")
    is_target = lit(True).alias("of_target")
    texts_df = docs.select(doc_id, "text", lit(True).alias("of_corpus"))
    if "text" in target.columns:
        texts_df = texts_df.unionByName(
            target.select("text", is_target), allowMissingColumns=True
        )
    else:
        # The target ids grow with the corpus, so force a sort-merge join to avoid broadcasting them via the driver.
        texts_df = texts_df.join(
            target.select(doc_id, is_target).distinct().hint("merge"), "doc_id", "left"
        )
    losses_df = mean_losses(
        texts_df, [col("of_target"), col("of_corpus")], order, block_tokens
    ).where("row.of_corpus")
    target_loss = col("losses")[0]
    background_loss = col("losses")[1]
    metrics = {
        "target_loss": target_loss,
        "background_loss": background_loss,
        "score": target_loss - background_loss,
    }
    return losses_df.select(
        "row.doc_id",
        "n_tokens",
        *(metric.alias(name) for name, metric in metrics.items()),
    )
