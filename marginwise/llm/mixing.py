"""Weighted sampling of corpus sources with exact token budgets.

Each document gets a hash-based sampling key that orders it within its source. A range sort and
distributed prefix sums over a narrow projection find the key at which each source's budget is
exhausted. These cutoffs are broadcast back to the documents to avoid shuffling their text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode_outer,
    greatest,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from marginwise.errors import InputError
from marginwise.llm.text import first_words, word_count
from marginwise.operators.ordering import rank_all
from marginwise.session import materialize_table, create_small_dataframe

MAX_SOURCES = 100_000

Source = str | None

_BUDGET_SCHEMA = "name string, number int, source_size long, target double, epochs long, cut_position long"
_CUTOFF_SCHEMA = "number int, cut_key long, cut_among_ties long"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a corpus mix.

    ``weights`` maps sources to weights; unlisted sources get 0. If it is a sequence, its values are
    assigned cyclically to the sources in code-point order, nulls last. The mix targets ``scale``
    times the corpus token count, with each source capped at ``max_epochs`` epochs.
    """

    weights: Mapping[Source, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return each source's target token count, redistributing any shortfall by weight."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        if isinstance(self.weights, Mapping):
            weights = {
                source: Fraction(self.weights.get(source, 0)) for source in sources
            }
        else:
            weights = dict(
                zip(sources, cycle(map(Fraction, self.weights or [0])), strict=False)
            )
        if min([self.scale, self.max_epochs, *weights.values()]) < 0:
            raise ValueError("Weights, scale and max_epochs must not be negative")

        targets = dict.fromkeys(sources, Fraction(0))
        tokens_left = Fraction(self.scale) * sum(sizes.values())
        weight_left = sum(weights.values())
        for source in sorted(
            filter(weights.get, sources), key=lambda s: sizes[s] / weights[s]
        ):
            max_tokens = Fraction(self.max_epochs * sizes[source])
            targets[source] = min(
                tokens_left * weights[source] / weight_left, max_tokens
            )
            tokens_left = tokens_left - targets[source]
            weight_left = weight_left - weights[source]
        return targets


def allocate_tokens(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Allocate each source's token budget across its documents.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each
    document. ``size`` is the token count and defaults to the word count. ``taken`` is the number of
    tokens sampled, including repeats, and sums to the source's rounded ``target``. Full epochs are
    allocated first; the final epoch truncates at most one document per source. Results are
    deterministic regardless of partitioning. Raises ``InputError`` if there are more than
    ``MAX_SOURCES`` sources.

    Null is treated as a separate source. Null or empty texts have size 0 and contribute no tokens;
    long texts are counted in full. Duplicate rows and rows with null ids are separate documents.
    Other columns are ignored, and empty input returns no rows.
    """
    rows = _materialize_sampling_keys(
        docs, word_count("text") if size is None else size, config.seed
    )
    allocated = _apply_sampling_plan(
        rows, _build_sampling_plan(rows, config), col("doc_id")
    )
    return allocated.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def mix_corpus(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the corpus that ``allocate_tokens`` selects by word count, keeping all columns.

    A document appears once for each epoch that samples it. If a budget runs out mid-document,
    that copy's text is truncated after the last sampled word.
    """
    size = col("size")
    taken = col("taken")
    epoch = col("epoch")
    plan = _build_sampling_plan(
        _materialize_sampling_keys(docs, word_count("text"), config.seed), config
    )
    rows = _with_sampling_key(docs, word_count("text"), config.seed)
    epochs = when(taken > 0, sequence(lit(0), ceil(taken / size) - 1))
    allocated = _apply_sampling_plan(rows, plan, xxhash64(to_json("document")))
    copies = allocated.select(
        "document", size, taken, explode_outer(epochs).alias("epoch")
    )
    text = col("document.text")
    remaining_words = taken - epoch * size
    text = when(remaining_words < size, first_words(text, remaining_words)).otherwise(
        text
    )
    truncated = col("document").withField("text", text).alias("document")
    return copies.filter(epoch.isNotNull()).select(truncated).select("document.*")


def _with_sampling_key(docs: DataFrame, size: Column, seed: int) -> DataFrame:
    return docs.select(
        struct("*").alias("document"),
        "doc_id",
        make_valid_utf8(col("source").cast("string")).alias("source"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
    )


def _materialize_sampling_keys(docs: DataFrame, size: Column, seed: int) -> DataFrame:
    return materialize_table(_with_sampling_key(docs, size, seed).drop("document"))


def _build_sampling_plan(rows: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's number of full epochs and the cutoff key of its partial epoch.

    ``cut_among_ties`` is the cutoff as a cumulative token offset over the rows that match their
    source's cutoff key, across all sources.
    """
    budgets = _compute_source_budgets(rows, config)
    key_sizes = (
        _join_on_source(rows, budgets)
        .groupBy("number", "key", "cut_position")
        .agg(F.sum("size").alias("size"))
    )
    prefix_sums = rank_all(key_sizes, ["number", "key"], {"end": "size"}).rows
    remaining = col("cut_position") - (col("end") - col("size"))
    cutoff_rows = prefix_sums.filter(
        (remaining > 0) & (remaining <= col("size"))
    ).select("number", "key", "size", remaining)
    cutoffs, offset = [], 0
    for source_index, key, size, taken in sorted(cutoff_rows.collect()):
        cutoffs.append((source_index, key, offset + taken))
        offset += size
    cutoffs_df = create_small_dataframe(
        rows.sparkSession, cutoffs, StructType.fromDDL(_CUTOFF_SCHEMA)
    )
    return budgets.join(broadcast(cutoffs_df), "number", "left")


def _compute_source_budgets(rows: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's token budget. ``cut_position`` is a global offset across sources."""
    sizes = dict(
        rows.groupBy("source").sum("size").orderBy("source").take(MAX_SOURCES + 1)
    )
    if len(sizes) > MAX_SOURCES:
        raise InputError(f"More than {MAX_SOURCES} sources; group them into fewer")
    budgets, offset = [], 0
    for index, (source, target) in enumerate(config.targets(sizes).items()):
        epochs, remainder = divmod(round(target), sizes[source] or 1)
        budgets.append(
            (source, index, sizes[source], float(target), epochs, offset + remainder)
        )
        offset += sizes[source]
    return create_small_dataframe(
        rows.sparkSession, budgets, StructType.fromDDL(_BUDGET_SCHEMA)
    )


def _join_on_source(rows: DataFrame, source_lookup: DataFrame) -> DataFrame:
    return rows.join(broadcast(source_lookup), col("source").eqNullSafe(col("name")))


def _apply_sampling_plan(
    rows: DataFrame, plan: DataFrame, tie_breaker: Column
) -> DataFrame:
    """Add the ``taken`` column. Prefix sums resolve any number of ties on a cutoff key."""
    size = col("size")
    key = col("key")
    cutoff_key = col("cut_key")
    joined = _join_on_source(rows, plan)
    is_at_cutoff = key.eqNullSafe(cutoff_key)
    ties = joined.filter(is_at_cutoff).withColumn("row", monotonically_increasing_id())
    sort_keys = ["number", tie_breaker, "size", "row"]
    prefix_sums = rank_all(materialize_table(ties), sort_keys, {"end": "size"}).rows
    remaining = col("cut_among_ties") - col("end") + size
    other_rows = joined.filter(~is_at_cutoff).withColumn(
        "extra", when(key < cutoff_key, size).otherwise(0)
    )
    cutoff_rows = prefix_sums.select(
        *joined.columns, least(size, greatest(remaining, lit(0)))
    )
    return other_rows.union(cutoff_rows).withColumn(
        "taken", col("epochs") * size + col("extra")
    )
