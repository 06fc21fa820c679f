"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Documents with identical shingle sets collapse into one node, indexed by each (coordinate, value) of its signature.
2. Prefix filtering: to match another node in T coordinates, a node must share a posting list with it outside its
   T - 1 longest, so it is only kept in the shorter lists.
3. Skipping: long lists are never merged. Their matches are counted by probing the signatures of the pairs found in
   the short lists. Pairs with at least T matches are verified against their full shingle sets.
4. The duplicate groups are the connected components of the verified edges.

The join runs twice. The first run compares each node only with its leader, the node that heads most of its lists. This
connects a cluster of duplicates with one comparison per member. The second run handles all pairs not yet connected.
Posting lists are partitioned into tiles of bounded size, and each tile emits only the edges of a spanning forest.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fareloom.functions.numbers import sums
from fareloom.llm import ragged
from fareloom.llm.documents import select_id_and_text, deduplicate_by_id
from fareloom.llm.minhash import (
    COORDINATE_MASK,
    FIRST_MAIN_BLOCK,
    MinHashConfig,
    verify_tile_candidates,
    find_tile_candidates,
)
from fareloom.llm.tasks import apply_text_udf, map_chunks
from fareloom.operators.components import connected_components
from fareloom.operators.frames import get_latest_per_key, union_by_position
from fareloom.operators.hot_keys import salted_join
from fareloom.operators.joins import broadcast_if_small
from fareloom.workspace import cached, stored

BLOCK_NODES = 1024

_SHINGLES_PER_NODE = 1024
# Posting lists are independent across coordinates, so building them in several passes reduces scratch disk usage.
_COORDINATES_PER_PASS = 48
_TILE_KEYS = ("list", "low", "high")
_CANDIDATE_SCHEMA = "list bigint, low bigint, high bigint, node bigint, component bigint, slot bigint, partners binary"


def find_near_duplicate_groups(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum ID in the group) and `kept` for each document.

    `kept` is true when `doc_id` equals `component_id`. Text is split on ASCII whitespace, and only A-Z are lowercased.
    A text shorter than one shingle counts as a single shingle, and long texts are not truncated. Rows with a null ID,
    null text or no words never match and are always kept. Rows are deduplicated by ID, keeping the maximum text. Empty
    input returns no rows. `block_nodes` controls the tile size and does not affect the result.
    """
    return _assign_groups(
        deduplicate_by_id(select_id_and_text(docs)), config, block_nodes
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicate_groups` marks as `kept`, with all columns unchanged."""
    docs = deduplicate_by_id(docs)
    groups = _assign_groups(select_id_and_text(docs), config, BLOCK_NODES)
    duplicate_ids = stored(
        groups.filter(~col("kept")).select("doc_id"), "near-duplicates"
    )
    df = docs.select(struct("*").alias("row"), "doc_id")
    return df.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").select(
        "row.*"
    )


def _assign_groups(
    texts: DataFrame, config: MinHashConfig, block_nodes: int
) -> DataFrame:
    sketches = map_chunks(
        texts,
        lambda chunk: {"doc_id": chunk["doc_id"], **config.sketches(chunk["text"])},
        "doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>",
    )
    is_comparable = isnotnull("doc_id") & (col("n_shingles") > 0)
    with cached(sketches):
        doc_digests = stored(sketches.drop("signature"), "set-digests")
        nodes = sketches.filter(is_comparable).groupBy(
            "digest", "n_shingles", "signature"
        )
        nodes = stored(
            nodes.agg(F.min("doc_id").alias("node"), F.count("*").alias("n_copies")),
            "distinct-sets",
        )

    roots = connected_components(
        _find_similarity_edges(texts, nodes, config, block_nodes)
    )
    digest_roots = nodes.join(roots, "node", "left").select(
        "digest", "n_copies", coalesce("root", "node").alias("root")
    )
    digest_roots = stored(digest_roots, "classes")
    grouped = salted_join(
        doc_digests.filter(is_comparable),
        digest_roots,
        "digest",
        size="n_copies",
        spread_by="doc_id",
    )
    singletons = doc_digests.filter(~is_comparable).select(
        "doc_id", "n_shingles", "doc_id"
    )
    assignments = grouped.select(
        "doc_id", "n_shingles", col("root").alias("component_id")
    ).union(singletons)
    return assignments.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _find_similarity_edges(
    texts: DataFrame, nodes: DataFrame, config: MinHashConfig, block_nodes: int
) -> DataFrame:
    """Return enough edges to connect all near-duplicate nodes, without listing every similar pair."""
    prefixes = broadcast_if_small(stored(_compute_prefixes(nodes, config), "prefixes"))
    # Tiles compare signatures coordinate by coordinate, so a 32-bit hash of each entry is sufficient.
    candidate_nodes = nodes.join(prefixes, "node").selectExpr(
        *prefixes.columns,
        "n_shingles",
        "transform(prefix, coordinate -> signature[coordinate]) AS lists",
        "transform(signature, entry -> hash(entry)) AS signature",
    )
    candidate_nodes = stored(candidate_nodes, "suspects")
    tile_join = _TileJoin(texts, candidate_nodes, config, block_nodes)

    followers = candidate_nodes.filter("leader < node").select(
        col("leader").alias("list"), "node"
    )
    leader_postings = followers.union(
        followers.select("list", "list").distinct()
    ).withColumns(
        {
            "side": (col("node") == col("list")).cast("bigint"),
            "component": col("node"),
            "earlier": array().cast("array<smallint>"),
        }
    )
    leader_edges = tile_join.links(leader_postings).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )

    postings = (
        candidate_nodes.join(leader_edges, "node", "left")
        .selectExpr(
            "node",
            "coalesce(other, node) AS side",
            "prefix",
            "posexplode(lists) AS (place, list)",
        )
        .selectExpr(
            "list",
            "node",
            "side",
            "side AS component",
            "slice(prefix, 1, place) AS earlier",
        )
    )
    return leader_edges.union(tile_join.links(postings))


def _find_shared_postings(nodes: DataFrame, first_coordinate: int) -> DataFrame:
    """Return one pass's postings from multi-node lists, with the list `length` and another member as `partner`.

    `partner` is the list's minimum node, or its maximum for the minimum node itself. In a list of three, `third` is
    the remaining member.
    """
    entries = F.slice("signature", first_coordinate + 1, _COORDINATES_PER_PASS)
    postings = nodes.select("node", explode(entries).alias("list"))
    list_stats = postings.groupBy("list").agg(
        F.count("*").alias("length"),
        F.min("node").alias("first"),
        F.max("node").alias("last"),
        bit_xor("node").alias("xor"),
    )
    return (
        salted_join(
            postings,
            stored(list_stats.filter("length > 1"), "lists"),
            "list",
            size="length",
            spread_by="node",
        )
        .withColumn("partner", expr("if(node = first, last, first)"))
        .withColumn(
            "coordinate", col("list").bitwiseAND(COORDINATE_MASK).cast("smallint")
        )
        .selectExpr(
            "node",
            "length",
            "coordinate",
            "partner",
            "if(length = 3, xor ^ node ^ partner, NULL) AS third",
        )
    )


def _compute_prefixes(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the `prefix` (coordinates sorted by list length) and `leader` of each node that may meet the threshold."""
    min_matches = config.least_matches()
    pass_starts = range(0, config.coordinates, _COORDINATES_PER_PASS)
    lists_by_node = (
        union_by_position(
            [
                stored(_find_shared_postings(nodes, start), "shared-postings")
                for start in pass_starts
            ]
        )
        .repartition("node")
        .groupBy("node")
        .agg(
            collect_list(struct("length", "coordinate", "partner", "third")).alias(
                "lists"
            )
        )
        .filter(size("lists") >= min_matches)
    )

    # Matches in lists of two or three can be counted exactly here. Prune nodes that would miss the threshold even if
    # all their longer lists matched.
    max_short_matches = _mode_with_count(
        array_compact(concat("short.partner", "short.third"))
    )["count"]
    return (
        lists_by_node.withColumn(
            "short", F.filter("lists", lambda entry: entry["length"] <= 3)
        )
        .filter(size("lists") - size("short") + max_short_matches >= min_matches)
        .select(
            "node",
            F.slice(sort_array("lists"), 1, size("lists") - min_matches + 1).alias(
                "lists"
            ),
        )
        .withColumns(
            {
                "prefix": col("lists.coordinate"),
                "leader": _mode_with_count(col("lists.partner"))["value"],
            }
        )
        .drop("lists")
    )


def _mode_with_count(values: Column) -> Column:
    """Return a struct with the `count` and `value` of an array's most frequent element."""
    empty_run = struct(lit(0).alias("count"), lit(None).cast("bigint").alias("value"))

    def merge(acc: Column, value: Column) -> Column:
        count = when(acc["run"]["value"] == value, acc["run"]["count"] + 1).otherwise(1)
        current_run = struct(count.alias("count"), value.alias("value"))
        longest_run = when(count > acc["best"]["count"], current_run).otherwise(
            acc["best"]
        )
        return struct(current_run.alias("run"), longest_run.alias("best"))

    initial = struct(empty_run.alias("run"), empty_run.alias("best"))
    return aggregate(sort_array(values), initial, merge, lambda acc: acc["best"])


@dataclass(frozen=True)
class _TileJoin:
    """A tiled self-join that finds similarity edges within posting lists."""

    texts: DataFrame
    suspects: DataFrame
    similarity: MinHashConfig
    block_nodes: int

    def links(self, postings: DataFrame) -> DataFrame:
        """Return verified edges between nodes that share a posting list and differ in `side`.

        `postings` has columns (list, node, side, component, earlier). Nodes with the same `component` are already
        connected. `earlier` holds the coordinates of the node's shorter lists.
        """
        config = self.similarity
        min_matches = self.similarity.least_matches()
        tiles = self._tiles(postings).groupBy(*_TILE_KEYS)
        candidates = tiles.applyInArrow(
            lambda tile: find_tile_candidates(tile, config, min_matches),
            _CANDIDATE_SCHEMA,
        )
        texts = self.texts.toDF("node", "text").join(
            broadcast_if_small(stored(candidates, "candidates")), "node"
        )
        # Only candidates need full shingle sets, so recompute them here instead of storing them for every node.
        shingle_sets = apply_text_udf(
            lambda chunk: ragged.to_lists(*config.shingle_sets(chunk)), "array<bigint>"
        )
        tiles = (
            texts.withColumn("shingles", shingle_sets).drop("text").groupBy(*_TILE_KEYS)
        )
        edges = tiles.applyInArrow(
            lambda tile: verify_tile_candidates(tile, config),
            "node bigint, other bigint",
        )
        return stored(edges, "links")

    def _tiles(self, postings: DataFrame) -> DataFrame:
        """Hash-partition each posting list into blocks, and replicate each block to its tiles (block pairs).

        The list's largest side gets dedicated blocks with negative IDs, which are never paired with each other.
        """
        mixed_lists = stored(self._mixed_lists(postings), "mixed-lists")
        posting_hash = xxhash64("list", "node")
        block = when(
            col("side") == col("main_side"),
            FIRST_MAIN_BLOCK - pmod(posting_hash, "main_blocks"),
        )
        first_paired_block = when(col("block") < 0, 0).otherwise(-col("main_blocks"))
        return (
            salted_join(postings, mixed_lists, "list", size="length", spread_by="node")
            .withColumn("block", block.otherwise(pmod(posting_hash, "other_blocks")))
            .join(self.suspects.select("node", "n_shingles", "signature"), "node")
            .withColumn(
                "met", explode(sequence(first_paired_block, col("other_blocks") - 1))
            )
            .filter("met != block")
            .withColumns(
                {"low": least("block", "met"), "high": greatest("block", "met")}
            )
            .select(
                *_TILE_KEYS,
                "block",
                "node",
                "side",
                "component",
                "earlier",
                "n_shingles",
                "signature",
            )
        )

    def _mixed_lists(self, postings: DataFrame) -> DataFrame:
        """Return the posting lists with multiple sides, and their block counts. A long text counts as several nodes.

        Lists with identical members are deduplicated, since only the first in prefix order can emit a pair.
        """
        node_weight = ceil(col("n_shingles") / _SHINGLES_PER_NODE)
        agg_inputs = {
            "length": lit(1),
            "places": node_weight,
            "priority": -size("earlier"),
            "members": xxhash64("node"),
        }
        agg_exprs = [
            *sums("length", "priority"),
            bit_xor("members").alias("members"),
            F.min("node").alias("node"),
        ]
        mixed_lists = (
            postings.join(self.suspects.select("node", "n_shingles"), "node")
            .withColumns(agg_inputs)
            .groupBy("list", "side")
            .agg(*agg_exprs, *sums("places"))
            .groupBy("list")
            .agg(
                *agg_exprs,
                max_by("side", "places").alias("main_side"),
                ceil(F.max("places") / self.block_nodes).alias("main_blocks"),
                ceil((F.sum("places") - F.max("places")) / self.block_nodes).alias(
                    "other_blocks"
                ),
            )
            .filter("other_blocks > 0")
        )
        return get_latest_per_key(mixed_lists, ["node", "members"], ["priority"]).drop(
            "node", "members", "priority"
        )
