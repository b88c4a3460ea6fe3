"""Near-duplicate detection by LSH banding of SetSketch registers, verified on full shingle sets.

Documents with identical sets are merged first. Each distinct set is assigned to one bucket per band
of registers. Candidate pairs are filtered by the similarity estimated from their registers, and
then verified.

A bucket may hold millions of near duplicates, so its pairs are never enumerated. Its members are
first compared with its head (the smallest id), which links nearly all true duplicates. Only members
still outside the bucket's main component are then compared with all the others, in tiles. Before
that, large buckets are pruned of members with too many unique shingles to link with anything, which
covers most documents that only share boilerplate. The resulting components are the same as those
from comparing all pairs in every bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from topicloom.functions.names import named
from topicloom.llm import set_sketch
from topicloom.llm.batches import map_texts
from topicloom.llm.components import (
    connected_components,
    merge_components,
    with_components,
)
from topicloom.llm.near_pairs import (
    NearDedupSettings,
    link_tiles,
    filter_candidate_pairs,
    verify_pairs,
)
from topicloom.llm.shingles import count_unique_shingles, shingle_set
from topicloom.llm.tiles import group_by_tile
from topicloom.operators.layout import join_lookup, join_skewed, filter_by_keys
from topicloom.operators.ranking import top_per_group
from topicloom.workspace import SizedDataFrame, scratch_scope, snapshot

# For block sizing, a document takes one slot per this many shingles, rounded up.
SHINGLES_PER_PLACE = 4096


def find_near_duplicate_groups(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` for each id.

    ``component_id`` is the smallest id in the connected component, and that document is marked
    ``kept``. Texts are compared in full. Null, empty and blank texts have no shingles and match
    nothing. Rows sharing an id are treated as one document, which is linked if any of its texts
    matches and reports the size of its largest shingle set. Rows with a null id, and columns other
    than ``doc_id`` and ``text``, are ignored. Empty input returns an empty DataFrame.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").dropna(
        subset="id"
    )
    with scratch_scope() as scope:
        sketches = snapshot(_compute_sketches(texts, settings)).frame
        non_empty = sketches.filter(F.col("n_shingles") > 0)
        sets = non_empty.groupBy("digest", "n_shingles", "registers")
        sets = snapshot(
            sets.agg(F.min("id").alias("id"), F.count("*").alias("n"))
        ).frame
        representatives = sets.filter(F.col("n") > 1).select(
            "digest", F.col("id").alias("first")
        )
        copies = snapshot(
            non_empty.join(representatives, "digest").select("id", "first")
        ).frame
        components = _find_components(copies, sets.drop("digest", "n"), texts, settings)

        doc_stats = sketches.groupBy("id").agg(F.max("n_shingles"), F.count("*"))
        groups = with_components(
            doc_stats.toDF("id", "n_shingles", "n_rows"), components
        ).select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            F.col("component").alias("component_id"),
            (F.col("id") == F.col("component")).alias("kept"),
            "n_rows",
        )
        return scope.keep(snapshot(groups)).frame


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group, choosing the smallest id and then text.

    Rows with a null id can't be linked, so they are all kept.
    """
    groups = find_near_duplicate_groups(docs, settings)
    duplicate_ids = groups.filter(~F.col("kept") | (F.col("n_rows") > 1)).select(
        "doc_id", "kept"
    )
    duplicate_ids = snapshot(duplicate_ids, repeated=F.count_if("kept"))
    deduplicated = join_lookup(docs, duplicate_ids, ["doc_id"], "left_anti")
    if duplicate_ids.totals["repeated"]:
        same_id_rows = docs.join(
            duplicate_ids.frame.filter("kept"), "doc_id", "left_semi"
        )
        same_id_rows = same_id_rows.select("doc_id", F.struct("*").alias("row"))
        order = [F.col("row.text").asc_nulls_last(), F.to_json("row")]
        deduplicated = deduplicated.unionByName(
            top_per_group(same_id_rows, "doc_id", order, 1, "rank").select("row.*")
        )
    return deduplicated.select(*map(named, docs.columns))


def _compute_sketches(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    def sketch_batch(contents: list[bytes]) -> list[list]:
        sets = [shingle_set(content, settings.shingle_words) for content in contents]
        registers = [
            row.tobytes() for row in set_sketch.build_sketches(sets, settings.registers)
        ]
        return [list(map(len, sets)), list(map(xxh3_128_digest, sets)), registers]

    schema = "n_shingles long, digest binary, registers binary"
    return map_texts(texts, "text", schema, lambda: sketch_batch)


def _find_components(
    copies: DataFrame, sets: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Compute connected components from the links in ``copies`` and those between distinct sets."""
    members = snapshot(_bucket_members(sets, settings)).frame
    head_pairs = members.selectExpr("head AS anchor", "id AS member").distinct()
    links = verify_pairs(
        filter_candidate_pairs(head_pairs, sets, settings), texts, settings
    )
    components = connected_components(links.union(copies))

    members = with_components(members.drop("head"), components)
    mixed = _filter_multi_component_buckets(
        members.withColumn("shareable", F.col("n_shingles")), settings
    )
    if mixed.totals["in_large"]:
        mixed = _filter_multi_component_buckets(
            _prune_large_buckets(mixed.frame, texts, settings), settings
        )
    if not mixed.rows:
        return components
    return merge_components(
        components, link_tiles(_tiles(mixed, sets), texts, settings)
    )


def _bucket_members(sets: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return ``id``, ``n_shingles``, ``bucket`` and ``head`` for each non-head bucket member."""
    width = settings.band_bytes
    bands = [
        F.substring("registers", 1 + band * width, width)
        for band in range(settings.bands)
    ]
    entries = sets.select("*", F.posexplode(F.array(*map(F.xxhash64, bands))))
    # Encode the band in the bucket id so it can be recovered as bucket % settings.bands.
    bucket = F.pmod("col", F.lit(2**62 // settings.bands)) * settings.bands + F.col(
        "pos"
    )
    entries = entries.select(bucket.alias("bucket"), "id", "n_shingles")
    heads = entries.groupBy("bucket").agg(
        F.min("id").alias("head"), F.count("*").alias("n")
    )
    members = join_skewed(entries, heads.filter(F.col("n") > 1), "bucket")
    return members.filter(F.col("id") != F.col("head")).drop("n")


def _filter_multi_component_buckets(
    members: DataFrame, settings: NearDedupSettings
) -> SizedDataFrame:
    """Keep members of buckets with multiple components, adding bucket statistics as ``mix``."""
    members = snapshot(members).frame
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum(F.ceil(F.col("n_shingles") / SHINGLES_PER_PLACE)).alias("places"),
        F.min("n_shingles").alias("smallest"),
    )
    bucket_stats = F.struct(
        F.max(F.struct("places", "component"))["component"].alias("main"),
        F.ceil(F.max("places") / settings.block_docs).alias("main_blocks"),
        F.ceil((F.sum("places") - F.max("places")) / settings.block_docs).alias(
            "other_blocks"
        ),
        F.min("smallest").alias("smallest"),
    )
    buckets = (
        component_stats.groupBy("bucket")
        .agg(bucket_stats.alias("mix"))
        .filter(F.col("mix.other_blocks") > 0)
    )
    return snapshot(
        join_skewed(members, buckets, "bucket"), in_large=F.count_if(_is_large_bucket())
    )


def _is_large_bucket() -> Column:
    return F.col("mix.main_blocks") + F.col("mix.other_blocks") > 2


def _prune_large_buckets(
    members: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Drop members of large buckets that provably cannot link with any other member.

    A member's overlap is bounded by the number of its shingles that occur in some other member.
    This upper bound is stored as ``shareable``, and must be high enough to meet the threshold
    given the size of the bucket's smallest set.
    """
    large_members = (
        members.filter(_is_large_bucket()).select("id", "n_shingles").distinct()
    )
    large_members = snapshot(large_members, n_shingles=F.sum("n_shingles"))
    member_texts = filter_by_keys(texts, large_members.select("id"))
    unique_counts = count_unique_shingles(
        member_texts, large_members.totals["n_shingles"], settings.shingle_words
    )
    # Exclude ids with multiple rows, since their count doesn't describe any single shingle set.
    unique_counts = unique_counts.join(
        member_texts.groupBy("id").count().filter("count = 1"), "id"
    ).drop("count")

    max_overlap = F.col("n_shingles") - F.coalesce(
        F.when(_is_large_bucket(), F.col("n_unique")), F.lit(0)
    )
    with_bounds = members.join(unique_counts, "id", "left").withColumn(
        "shareable", max_overlap
    )
    best_case_size = F.greatest("shareable", "mix.smallest")
    may_link = settings.is_enough(
        F.col("shareable"), F.col("n_shingles"), best_case_size
    )
    return with_bounds.filter(may_link).drop("mix", "n_unique")


def _tiles(mixed: SizedDataFrame, sets: DataFrame) -> GroupedData:
    """Pair the blocks outside a bucket's main component with each other and with those inside."""
    in_main = F.col("component") == F.col("mix.main")
    main_blocks = F.col("mix.main_blocks")
    other_blocks = F.col("mix.other_blocks")
    block = F.when(in_main, other_blocks + F.pmod(F.xxhash64("id"), main_blocks))
    block = block.otherwise(F.pmod(F.xxhash64("id"), other_blocks))
    n_partner_blocks = F.when(in_main, other_blocks).otherwise(
        other_blocks + main_blocks
    )
    registers = filter_by_keys(sets.select("id", "registers"), mixed.select("id"))
    return group_by_tile(
        mixed.frame.join(registers, "id"), ["bucket"], block, n_partner_blocks
    )
