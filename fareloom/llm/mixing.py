"""Mix sources to target weights by upsampling or downsampling their documents, using only built-in Spark functions.

A source's sampling rate is its target divided by its size. Each document is emitted floor(rate) times, plus once more
with probability equal to the fractional part. The random draw is a hash of the document, so results are deterministic
across reruns and task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fareloom.operators.hot_keys import (
    salted_join,
    scan_groups,
    sum_after,
    sum_before,
    with_row_numbers,
)
from fareloom.operators.joins import is_broadcastable
from fareloom.workspace import checkpoint

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    `weights` is either a mapping by source name, where unlisted sources get weight 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The target size is `share` times the corpus word count.
    Each source is capped at `most_repeats` times its size, and the excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    most_repeats: float = 3.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.most_repeats) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input row as many times as `plan_mix` specifies, with all columns unchanged."""
    plan_df = _with_copy_counts(docs, config)
    return plan_df.select(
        "row", explode(array_repeat(lit(True), col("copies").cast("int")))
    ).select("row.*")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `size` in words, `source_size`, `target`, `rate` and `copies` for each (doc_id, text, source) row.

    Null texts have size 0, and long texts are not truncated. Null is treated as a regular source. A source with no
    words has rate 0. Rows are not deduplicated, and identical rows get the same draw. Empty input returns no rows.
    """
    return _with_copy_counts(docs, config).select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def compute_source_targets(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `n_documents`, `source_size` and `target` (both in words), and the sampling `rate` for each `source`."""
    sizes = docs.groupBy("source").agg(
        count("*").alias("n_documents"), F.sum(_word_count()).alias("source_size")
    )
    sources = _with_source_weights(checkpoint(sizes), config.weights).withColumn(
        "cap", col("source_size") * config.most_repeats
    )
    target = least(
        "cap", col("weight") * _words_per_weight(sources, config.share)
    ).cast("double")
    rate = least(
        zeroifnull(try_divide(target, "source_size")), lit(float(config.most_repeats))
    )
    return sources.select(
        "source",
        "n_documents",
        "source_size",
        target.alias("target"),
        rate.alias("rate"),
    )


def _with_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    targets = compute_source_targets(docs, config)
    draw = (
        shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 11) / 2.0**53
    )
    df = docs.select(
        struct("*").alias("row"),
        "doc_id",
        "source",
        _word_count().alias("size"),
        draw.alias("draw"),
    )
    if is_broadcastable(targets):
        broadcast_targets = broadcast(
            targets.withColumnRenamed("source", "known_source")
        )
        df = df.join(broadcast_targets, col("source").eqNullSafe(col("known_source")))
    else:
        df = salted_join(df, targets, "source", size="n_documents", spread_by="draw")
    base_copies = floor("rate")
    return df.withColumn(
        "copies", base_copies + (col("draw") < col("rate") - base_copies).cast("bigint")
    )


def _word_count() -> Column:
    return regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast("bigint")


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    numbered_df = with_row_numbers(
        sources.withColumn("name", struct(isnull("source"), "source")), "name", "place"
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        (col("place") % len(weights)).cast("int"),
    )
    return numbered_df.select(*sources.columns, weight.alias("weight"))


def _words_per_weight(sources: DataFrame, size_ratio: float) -> float:
    """Find the water-filling level at which the targets min(cap, level * weight) sum to the requested mix size.

    Sources reach their caps in order of cap / weight. Capping too few or too many of them underestimates the
    level, so the correct value is the maximum over all split points.
    """
    (total_words,) = sources.agg(zeroifnull(F.sum("source_size"))).first()
    weighted_df = sources.filter("weight > 0").withColumns(
        {"corpus": lit(0), "full_at": col("cap") / col("weight")}
    )
    running_sums = {
        "capped": sum_before(col("cap")),
        "later_weight": sum_after(col("weight")),
    }
    splits_df = scan_groups(
        weighted_df, ["corpus"], ["full_at", "source"], **running_sums
    )
    level = (size_ratio * total_words - col("capped")) / (
        col("weight") + col("later_weight")
    )
    return splits_df.agg(zeroifnull(F.max(level))).first()[0]
