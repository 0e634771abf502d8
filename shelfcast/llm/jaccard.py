"""An exact n-gram Jaccard join, as a blocked product of the document-by-shingle matrix.

With A the incidence matrix, A times its transpose holds every pair's overlap. A row of n shingles
links only with a row that shares ceil(threshold * n) of them, and that bound discards nearly all of
the product before it is computed:

1. A row with more private columns than the bound allows is dropped. A slice of the columns is
   enough to show this for most rows, and equal rows then count once.
2. With columns ordered from rare to common, linked rows share a column of their prefixes
   (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). Rows are gathered into blocks
   of bounded size by their busiest prefix column, and two blocks meet only if prefixes do.
3. Each tile, a pair of blocks, is multiplied in one task. It returns link counts and a spanning
   forest, never the pairs, so a large group of near copies spreads over as many tasks as it needs.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.corpus import (
    ROW_KEY_TYPE,
    select_keyed_texts,
    materialize_and_release,
    row_key,
)
from shelfcast.llm.tiles import find_component_roots, count_overlaps
from shelfcast.llm.words import TokenizedTexts
from shelfcast.operators.components import connected_components
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """When two documents link, and how much of the product one task takes.

    Attributes:
        width: the words of a shingle. Words are split at ASCII white space, and A-Z is
            lower-cased. A shorter text is one shingle.
        threshold: the least Jaccard similarity of two shingle sets; ties link.
        block_rows, block_entries: about the most rows and shingles of a block. They change no
            result.
    """

    width: int = 5
    threshold: float = 0.8
    block_rows: int = 512
    block_entries: int = 500_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator, so that all bounds are exact."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def reached(self, part, whole):
        """Whether ``part`` is at least the threshold's share of ``whole``; columns or arrays."""
        numerator, denominator = self.ratio
        return part * denominator >= whole * numerator


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group the documents that chains of similar texts connect.

    Returns a row for every input row: ``doc_id``, ``n_shingles``, ``component_id`` (the least id in
    its group) and ``n_links`` (the other rows that it is similar to). A null or wordless text has
    no shingles and links with nothing. Repeated rows link with each other. A row without an id
    links like any other, and a group of only such rows has a null ``component_id``. Other input
    columns are ignored.
    """
    return _find_duplicate_groups(docs, similarity).selectExpr(
        "key.doc_id", "size AS n_shingles", "leader.doc_id AS component_id", "n_links"
    )


def deduplicate_by_similarity(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the least id in their group.

    Of rows with the same id and text one stays. Wordless texts are in no group, so they stay.
    """
    followers = (
        _find_duplicate_groups(docs, similarity)
        .filter("key <> leader")
        .select("key")
        .distinct()
    )
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("document"))
    kept = join_lookup(rows.dropDuplicates(["key"]), followers, ["key"], "left_anti")
    return kept.select("document.*")


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, end to end, and how many each text has."""
    words = TokenizedTexts(texts, lower=True)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    # Zeros after each text fill up the one shingle of a short text.
    padding = (width - 1) * np.arange(len(counts) + 1)
    hashes = np.zeros(len(words.rows) + padding[-1], np.uint64)
    hashes[np.arange(len(words.rows)) + padding[words.rows]] = words.hashes()
    at = arrays.concat_ranges((words.offsets + padding)[:-1], counts)
    shingles = arrays.combine_hashes(*(hashes[at + place] for place in range(width)))

    for start, stop in pairwise(arrays.lengths_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    rows = arrays.lengths_to_segment_ids(counts)
    distinct = arrays.run_start_mask(shingles, rows)
    return shingles[distinct], np.bincount(rows[distinct], minlength=len(counts))


def _find_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Each row's ``key``, ``size``, ``n_links`` and the key of its group's ``leader``."""
    members = _prefilter_shingle_sets(select_keyed_texts(docs), similarity)
    sets = materialize_and_release(
        members.filter(F.size("shingles") > 0)
        .groupBy("signature", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(F.isnull("key.doc_id"), "key")).alias("first"),
            F.any_value("shingles").alias("shingles"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    links = materialize_and_release(
        _compute_tile_links(_assign_tiles(sets, similarity), similarity)
    )

    roots = connected_components(links.selectExpr("set_id AS a", "least AS b"))
    degrees = links.groupBy("set_id").agg(F.sum("linked_rows").alias("linked_rows"))
    placed = materialize(
        sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(degrees, "set_id", "left")
        .selectExpr(
            "signature",
            "first",
            "coalesce(root, set_id) AS root",
            "copies - 1 + coalesce(linked_rows, 0) AS n_links",
        )
    )
    leaders = placed.groupBy("root").agg(F.min("first")["key"].alias("leader"))
    led = join_lookup(placed, leaders, ["root"], "inner")
    return members.join(led, "signature", "left").selectExpr(
        "key",
        "size",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, key) AS leader",
    )


def _prefilter_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Each row's ``key``, set ``size`` and ``signature``, with ``shingles`` only if it may link."""
    # Twice the share of its columns that a row may lack: it goes if half of the slice is private.
    slice_end = np.uint64(min(int(2 * (1 - similarity.threshold) * 2**64), 2**64 - 1))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk in arrays.chunk_texts(batch["text"]):
                yield batch[chunk], *build_shingle_sets(
                    batch["text"][chunk], similarity.width
                )

    def entries_in_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, shingles, sizes in with_sets(batches):
            inside = shingles <= slice_end
            keys = rows["key"].take(arrays.lengths_to_segment_ids(sizes)[inside])
            columns = [*keys.flatten(), shingles[inside].view(np.int64)]
            yield pa.record_batch(columns, ["doc_id", "text_hash", "shingle"])

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, shingles, sizes in with_sets(batches):
            may_link = similarity.reached(
                sizes - rows["private"].fill_null(0).to_numpy(), sizes
            )
            kept = shingles[np.repeat(may_link, sizes)].view(np.int64)
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "size": sizes,
                    "signature": _compute_signatures(shingles, sizes),
                    "shingles": arrays.to_list_array(
                        kept, arrays.lengths_to_offsets(sizes * may_link)
                    ),
                }
            )

    private = materialize_and_release(
        texts.mapInArrow(entries_in_slice, "doc_id long, text_hash long, shingle long")
        .groupBy("shingle")
        .agg(
            F.count("*").alias("rows"),
            *(F.min(c).alias(c) for c in ("doc_id", "text_hash")),
        )
        .filter("rows = 1")
        .groupBy("doc_id", "text_hash")
        .count()
        .selectExpr("struct(doc_id, text_hash) AS key", "count AS private")
    )
    schema = f"key {ROW_KEY_TYPE}, size long, signature binary, shingles array<long>"
    return materialize_and_release(
        texts.join(private, "key", "left").mapInArrow(screen, schema)
    )


def _compute_signatures(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A 128-bit hash of each set."""
    sums = np.zeros((len(shingles) + 1, 2), np.uint64)
    sums[1:, 0], sums[1:, 1] = np.cumsum(shingles), np.cumsum(arrays.mix64(shingles))
    halves = np.diff(sums[arrays.lengths_to_offsets(sizes)], axis=0).ravel()
    return arrays.to_binary_array(halves, 2 * np.arange(len(sizes) + 1))


def _filter_shared_shingles(entries: DataFrame) -> DataFrame:
    """The ``entries`` whose ``shingle`` another one has too, with the number of such ``rows``."""
    shared = (
        entries.groupBy("shingle").agg(F.count("*").alias("rows")).filter("rows > 1")
    )
    return entries.join(materialize_and_release(shared), "shingle")


def _build_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Per set, the ``prefix`` columns that other prefixes hold; the busiest is its ``anchor``."""
    entries = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    from_commonest = Window.partitionBy("set_id").orderBy(F.desc("rows"), "shingle")
    prefixes = materialize_and_release(
        _filter_shared_shingles(entries)
        .withColumn("rest", F.row_number().over(from_commonest).cast("long"))
        .filter(similarity.reached(F.col("rest"), F.col("size")))
        .select(*entries.columns)
    )
    return materialize(
        _filter_shared_shingles(prefixes)
        .groupBy("set_id", "size")
        .agg(
            F.max(F.struct("rows", "shingle"))["shingle"].alias("anchor"),
            F.collect_list("shingle").alias("prefix"),
        )
    )


def _assign_tiles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Each set once for every tile, from block ``low`` to block ``high``, in which it may link."""
    prefixes = _build_prefixes(sets, similarity)
    load = F.greatest(
        F.count("*") / similarity.block_rows, F.sum("size") / similarity.block_entries
    )
    blocks = materialize(prefixes.groupBy("anchor").agg(F.ceil(load).alias("blocks")))

    entries = prefixes.select(
        "set_id", "size", "anchor", F.explode("prefix").alias("shingle")
    )
    offered = entries.groupBy("shingle", F.col("anchor").alias("other")).agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    meetings = (
        join_lookup(entries, offered, ["shingle"], "inner")
        .filter(similarity.reached(F.col("size"), F.col("smallest")))
        .filter(similarity.reached(F.col("largest"), F.col("size")))
        .select("set_id", "anchor", "other")
        .distinct()
    )

    own = _block_key("anchor", F.pmod(F.xxhash64("set_id"), "blocks"))
    other = _block_key("other", F.col("number"))
    return (
        meetings.join(blocks, "anchor")
        .join(blocks.toDF("other", "other_blocks"), "other")
        .join(sets, "set_id")
        .withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
        )
        .select(
            F.least(own, other).alias("low"),
            F.greatest(own, other).alias("high"),
            (own <= other).alias("in_low"),
            (own >= other).alias("in_high"),
            "set_id",
            "copies",
            "shingles",
        )
    )


def _block_key(anchor: str, number: Column) -> Column:
    return F.struct(F.col(anchor).alias("anchor"), number.alias("number"))


def _compute_tile_links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Per tile and linked set: its ``linked_rows`` there, and the ``least`` set that it reaches."""

    def multiply(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_id")
        ids = tile["set_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        in_low = tile["in_low"].to_numpy()
        in_high = tile["in_high"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)

        overlaps = count_overlaps(shingles.flatten().to_numpy(), sizes, in_low, in_high)
        unions = sizes[in_low, None] + sizes[in_high] - overlaps
        low, high = np.nonzero(similarity.reached(overlaps, unions))
        a = np.flatnonzero(in_low)[low]
        b = np.flatnonzero(in_high)[high]
        once = (a < b) | ~in_high[a]
        a, b = a[once], b[once]

        linked = np.bincount(a, copies[b], len(ids)) + np.bincount(
            b, copies[a], len(ids)
        )
        least = ids[find_component_roots(len(ids), a, b)]
        result = {"set_id": ids, "linked_rows": linked.astype(np.int64), "least": least}
        return pa.table(result).filter(linked > 0)

    return tiles.groupBy("low", "high").applyInArrow(
        multiply, "set_id long, linked_rows long, least long"
    )
