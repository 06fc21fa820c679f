"""Remove exact and near-duplicate passages across documents.

1. Build each document's compact windows under a few hash functions, about two per passage length per function.
2. Join each window to the earliest one with the same min-hash, whose document becomes its source. A passage shared by
   a million documents therefore produces a million rows rather than all pairs.
3. Use an interval join to find the passages where windows from enough hash functions overlap and have the same source.
   Verify these candidates against the source text.
4. The earliest document with a min-hash may be only a partial match, masking a full match in a later one. Run a second
   interval join on the min-hashes that still have unresolved collisions. Passages with an unresolved min-hash under
   every function are verified against each other using fingerprints of their words.
5. Run a similarity join, across all documents that contain them, on passages with an unresolved min-hash under enough
   functions. Identical excerpts are deduplicated, and the rest are compared in tiles of bounded size.

Every exact duplicate is found. A near-duplicate is found if it shares enough min-hashes with any earlier occurrence,
which by default gives 97% recall at the similarity threshold. Overlapping passages around an edit cover most of the rest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fareloom.llm.compact_windows import (
    PassageMatchConfig,
    build_compact_windows,
    fingerprint_passages,
    verify_candidate_spans,
)
from fareloom.llm.documents import select_id_and_text, deduplicate_by_id
from fareloom.llm.passage_tiles import (
    build_segment_postings,
    match_tile,
    extract_positional_shingles,
    pack_shared_shingle,
)
from fareloom.llm.spans import extract_span, remove_spans
from fareloom.llm.tasks import map_chunks
from fareloom.operators.hot_keys import salted_join
from fareloom.operators.joins import broadcast_if_small
from fareloom.session import overridden
from fareloom.workspace import stored

_BLOCK_PIECES = 512
_SEGMENTS_PER_BUNDLE = 128
_TILE_KEYS = ("bundle", "suspects_block", "sources_block")
_SEGMENT_SCHEMA = "list bigint, doc_id bigint, shingles array<bigint>"
_WINDOW_SCHEMA = "key bigint, doc_id bigint, first int, next int, stop int"
_SPAN_SCHEMA = "doc_id bigint, start int, end int"
# Let AQE use a shuffled hash join, avoiding the sort, when every partition on one side is within this size.
_HASH_JOIN_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "8m",
}


def remove_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove passages that match a passage in a document with a lower id.

    Returns `doc_id`, `has_repeats`, `n_removed_bytes`, `n_partners` (the number of matched documents, earlier or
    later), `source_ids` (the earlier ones), `spans` (the merged byte ranges removed) and `clean_text`.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Repeats within a single document are kept.
    Null text is treated as empty, texts shorter than a passage are unchanged, and long texts are searched in full.
    Rows with a null id are never matched. Rows with the same id are deduplicated, keeping the text that sorts last.
    Empty input produces an empty result.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    with overridden(docs.sparkSession, _HASH_JOIN_CONF):
        doc_matches = stored(
            _aggregate_by_document(
                _find_duplicate_spans(texts.dropna(subset="doc_id"), rule)
            ),
            "repeated-spans",
        )
    joined = texts.join(broadcast_if_small(doc_matches), "doc_id", "left")
    return joined.withColumn(
        "clean_text", remove_spans(col("text"), col("spans"))
    ).select(
        "doc_id",
        isnotnull("spans").alias("has_repeats"),
        (octet_length("text") - octet_length("clean_text"))
        .cast("bigint")
        .alias("n_removed_bytes"),
        zeroifnull("n_partners").alias("n_partners"),
        *[coalesce(name, array()).alias(name) for name in ("source_ids", "spans")],
        "clean_text",
    )


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    merged = _merge_spans(matches).groupBy("doc_id")
    spans = merged.agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    endpoints = expr(
        "stack(2, doc_id, source_id, source_id, NULL) AS (doc_id, source_id)"
    )
    edges = (
        matches.select("doc_id", "source_id")
        .distinct()
        .select(endpoints)
        .groupBy("doc_id")
    )
    source_ids = sort_array(collect_list("source_id")).alias("source_ids")
    return edges.agg(count("*").alias("n_partners"), source_ids).join(
        spans, "doc_id", "left"
    )


def _merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge overlapping or adjacent spans that have the same `doc_id` and `group_cols` values."""
    window_spec = Window.partitionBy("doc_id", *group_cols).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", (col("start") > prev_max_end).eqNullSafe(True))
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("doc_id", *group_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("doc_id", "start", "end", *group_cols)
    )


def _find_duplicate_spans(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return verified duplicate spans (doc_id, start, end, source_id). Spans may overlap."""
    windows = map_chunks(
        texts, lambda batch: build_compact_windows(batch, rule), _WINDOW_SCHEMA
    )
    shared_windows = stored(
        _with_earliest_source(windows, "first", "stop"), "shared-windows"
    )
    collisions = shared_windows.filter("source_id < doc_id")
    verified = stored(
        _verify_against_sources(collisions, texts, rule), "verified-passages"
    )

    is_covered = expr("doc_id = cut_from AND start <= first AND stop <= end")
    unresolved = collisions.join(
        verified.withColumnRenamed("doc_id", "cut_from"), is_covered, "left_anti"
    )
    unresolved_keys = stored(
        unresolved.select("key", "holders").distinct(), "open-keys"
    )
    unresolved_windows = salted_join(
        shared_windows.drop("holders"),
        unresolved_keys,
        "key",
        size="holders",
        spread_by="doc_id",
    )
    unresolved_windows = stored(
        unresolved_windows.select("doc_id", "first", "next", "stop"), "open-windows"
    )
    excerpts = _extract_candidate_excerpts(unresolved_windows, texts, rule.hashes)
    fingerprints = map_chunks(
        excerpts,
        lambda batch: fingerprint_passages(batch, rule),
        f"{_SPAN_SCHEMA}, key bigint",
    )
    exact_matches = (
        _with_earliest_source(fingerprints)
        .filter("source_id < doc_id")
        .select(verified.columns)
    )
    matches = verified.union(
        stored(_merge_spans(exact_matches, "source_id"), "hidden-passages")
    )

    unique_excerpts = _deduplicate_excerpts(
        _extract_candidate_excerpts(unresolved_windows, texts, rule.least_hashes)
    )
    excerpts = _with_removed_spans(unique_excerpts, matches).join(
        _filter_by_shared_shingles(unique_excerpts, rule), ["doc_id", "start"]
    )
    near_matches = _match_remaining_passages(stored(excerpts, "shared-stretches"), rule)
    return matches.union(stored(near_matches, "hidden-edited-passages"))


def _extract_candidate_excerpts(
    windows: DataFrame, texts: DataFrame, min_windows: int
) -> DataFrame:
    return _with_excerpt_text(
        stored(_find_overlaps(windows, ["doc_id"], min_windows), "open-passages"), texts
    )


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    """Keep each excerpt only in its earliest document. Later copies are exact duplicates, already marked for removal."""
    occurrences = excerpts.groupBy("text", "doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    earliest = occurrences.groupBy("text").agg(
        F.min(struct("doc_id", "spans")).alias("first")
    )
    return stored(
        earliest.select("first.doc_id", inline("first.spans"), "text"),
        "distinct-stretches",
    )


def _filter_by_shared_shingles(
    excerpts: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Return the excerpts that share enough shingles with other documents' excerpts, listing those shingles in `shared`."""
    schema = "doc_id bigint, start int, place int, key bigint"
    shingles = _with_earliest_source(
        map_chunks(
            excerpts, lambda batch: extract_positional_shingles(batch, rule), schema
        )
    )
    entry = pack_shared_shingle(
        col("place"), col("holders"), col("source_id") < col("doc_id")
    )
    # An excerpt's shingles are spread across all partitions, so map-side aggregation would not shrink the shuffle.
    entries = shingles.select("doc_id", "start", entry.alias("entry")).repartition(
        "doc_id", "start"
    )
    shared = entries.groupBy("doc_id", "start").agg(
        collect_list("entry").alias("shared")
    )
    return shared.filter(size("shared") >= rule.least_shared)


def _with_removed_spans(excerpts: DataFrame, matches: DataFrame) -> DataFrame:
    """Add a `cut` column with the merged, sorted spans from `matches` that overlap each excerpt."""
    overlaps = expr("doc_id = cut_from AND cut_start < end AND start < cut_end")
    removed = excerpts.join(
        _merge_spans(matches).toDF("cut_from", "cut_start", "cut_end"), overlaps
    ).groupBy("doc_id", "start")
    removed = stored(
        removed.agg(
            sort_array(collect_list(struct("cut_start", "cut_end"))).alias("cut")
        ),
        "cuts",
    )
    return excerpts.join(removed, ["doc_id", "start"], "left").withColumn(
        "cut", coalesce("cut", array())
    )


def _match_remaining_passages(
    excerpts: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Match each passage not covered by `cut` to the first earlier document with a similar passage in its excerpts."""
    schema = f"{_SEGMENT_SCHEMA}, starts array<bigint>, ends array<bigint>"
    suspects = stored(
        map_chunks(
            excerpts, lambda batch: build_segment_postings(batch, rule, True), schema
        ),
        "suspect-pieces",
    )
    suspect_counts = stored(
        suspects.groupBy("list").agg(count("*").alias("n_suspects")), "wanted-lists"
    )
    sources = (
        map_chunks(
            excerpts,
            lambda batch: build_segment_postings(batch, rule, False),
            _SEGMENT_SCHEMA,
        )
        .join(broadcast_if_small(suspect_counts), "list", "left_semi")
        .groupBy("list", "shingles")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    tiles = _tiles(suspects, stored(sources, "source-pieces"), suspect_counts).groupBy(
        *_TILE_KEYS
    )
    matches = tiles.applyInArrow(
        lambda tile: match_tile(tile, rule), f"{_SPAN_SCHEMA}, source_id bigint"
    )
    return matches.groupBy("doc_id", "start", "end").agg(
        F.min("source_id").alias("source_id")
    )


def _tiles(
    suspects: DataFrame, sources: DataFrame, suspect_counts: DataFrame
) -> DataFrame:
    """Hash-partition both sides of each posting list into blocks, and replicate each block for every opposite block.

    Short posting lists are bundled to amortize the cost of the UDF call per tile.
    """
    list_sizes = suspect_counts.join(
        sources.groupBy("list").agg(count("*").alias("n_sources")), "list"
    )
    list_sizes = stored(
        list_sizes.withColumn("length", col("n_suspects") + col("n_sources")),
        "piece-lists",
    )
    is_short = col("length") < _SEGMENTS_PER_BUNDLE
    n_bundles = (
        list_sizes.filter(is_short).agg(F.sum("length")).first()[0] or 0
    ) // _SEGMENTS_PER_BUNDLE + 1
    bundle = when(is_short, pmod("list", lit(n_bundles))).otherwise(col("list"))

    def assign_blocks(segments: DataFrame, side: str, other_side: str) -> DataFrame:
        n_blocks, n_other_blocks = (
            ceil(col(f"n_{name}") / _BLOCK_PIECES) for name in (side, other_side)
        )
        return (
            salted_join(segments, list_sizes, "list", size="length", spread_by="doc_id")
            .withColumn(f"{side}_block", pmod(xxhash64(*segments.columns), n_blocks))
            .withColumn(
                f"{other_side}_block", explode(sequence(lit(0), n_other_blocks - 1))
            )
        )

    suspect_blocks = assign_blocks(suspects, "suspects", "sources")
    source_blocks = assign_blocks(sources, "sources", "suspects")
    return suspect_blocks.unionByName(
        source_blocks, allowMissingColumns=True
    ).withColumn("bundle", bundle)


def _with_earliest_source(df: DataFrame, *position_cols: str) -> DataFrame:
    """Keep rows whose `key` occurs in multiple documents, adding its row count (`holders`) and earliest occurrence."""
    df = stored(df, "keyed-places")
    # A numeric min can use hash aggregation, whereas a struct min requires sort aggregation.
    earliest = (
        F.min(struct(col("doc_id").alias("id"), *position_cols))
        if position_cols
        else struct(F.min("doc_id").alias("id"))
    )
    key_stats = df.groupBy("key").agg(
        earliest.alias("source"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("holders"),
    )
    source_cols = [
        col("source")[name].alias(f"source_{name}") for name in ("id", *position_cols)
    ]
    sources = stored(
        key_stats.filter("source.id < last_id").select("key", "holders", *source_cols),
        "sources",
    )
    return salted_join(df, sources, "key", size="holders", spread_by="doc_id")


def _verify_against_sources(
    collisions: DataFrame, texts: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    pair_keys = ["doc_id", "source_id"]
    doc_spans = _find_overlaps(collisions, pair_keys, rule.least_hashes).groupBy(
        pair_keys
    )
    doc_spans = doc_spans.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    source_spans = collisions.groupBy(pair_keys).agg(
        F.min("source_first").alias("first"), F.max("source_stop").alias("stop")
    )
    candidates = stored(doc_spans.join(source_spans, pair_keys), "candidate-passages")

    source_counts = broadcast_if_small(
        stored(candidates.groupBy("source_id").count(), "citations")
    )
    sources = stored(
        texts.toDF("source_id", "source_text").join(source_counts, "source_id"),
        "source-texts",
    )
    text_pairs = salted_join(
        _with_excerpt_text(candidates, texts),
        sources,
        "source_id",
        size="count",
        spread_by="doc_id",
    ).select(
        *pair_keys,
        "start",
        "text",
        extract_span(col("source_text"), col("first"), col("stop")).alias(
            "source_text"
        ),
    )
    schema = f"{_SPAN_SCHEMA}, source_id bigint"
    return map_chunks(
        text_pairs,
        lambda batch: verify_candidate_spans(batch, rule),
        schema,
        columns=("text", "source_text"),
    )


def _with_excerpt_text(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the `text` of each materialized span. Small span tables are broadcast to avoid shuffling unrelated text."""
    with_text = texts.join(broadcast_if_small(spans), "doc_id")
    return with_text.withColumn(
        "text", extract_span(col("text"), col("start"), col("end"))
    )


def _find_overlaps(
    windows: DataFrame, keys: Sequence[str], min_windows: int
) -> DataFrame:
    """Run a sweep-line interval join over passage start offsets, partitioned by `keys`.

    Returns the `start` and `end` of each run of passages covered by at least `min_windows` windows.
    """
    events = expr(
        "array(struct(first AS at, 1 AS step), struct(next AS at, -1 AS step))"
    )
    window_spec = Window.partitionBy(*keys).orderBy("at")
    return (
        windows.select(*keys, "stop", inline(events))
        .withColumns(
            {
                "inside": F.sum("step").over(window_spec) >= min_windows,
                "end": F.max("stop").over(window_spec),
            }
        )
        .withColumn("was_inside", lag("inside", default=False).over(window_spec))
        .withColumn("end", lag("end").over(window_spec))
        .filter("inside != was_inside")
        .withColumn("start", lag("at").over(window_spec))
        .filter("was_inside")
        .select(*keys, "start", "end")
    )
