"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Texts that share a MinHash band become
candidate pairs. Their signatures are compared incrementally, and a pair is pruned once the
posterior probability that it meets the threshold falls below a tolerance. The remaining pairs are
verified against their full shingle sets.

Pairs are never shuffled, and exact duplicates are processed once. Each LSH bucket is assigned to
the *neighbourhood* of its lowest-id member, so texts that share many buckets are still shuffled
once. Large neighbourhoods are split into blocks, and each pair of blocks forms a *tile* of bounded
size. A tile emits only each text's link count and one edge to preserve connectivity.

A large cluster of near-duplicates would still require comparing every pair of blocks, so its texts
are first compared with a consensus shingle set. Those close enough that any two must meet the
threshold form a *clique*, whose link counts follow from its size. Clique members are compared only
with texts outside the clique.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tallymart.llm.batches import (
    Batches,
    Columns,
    blocks,
    group_blocks,
    map_batches,
    sizes_to_offsets,
    run_start_mask,
    concat_ranges,
)
from tallymart.llm.sieve import bloom_filter_by_id
from tallymart.llm.units import Words, ngram_hashes, mix64
from tallymart.operators.components import connected_components
from tallymart.operators.skew import lookup_join
from tallymart.runtime.folders import TemporaryFolder
from tallymart.runtime.scratch import materialize, create_temporary_folder
from tallymart.runtime.session import get_shuffle_partitions

NUM_MINHASHES = 192
_MINHASH_MULTIPLIERS = mix64(
    np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)
) | np.uint64(1)
_COMPARISON_BATCH_SIZE = 32
# A text's bands in a neighbourhood are stored as a bitmask in a single long.
_MAX_BANDS = 64
# These two settings tune the clique optimization. They affect performance only, not results.
_LARGE_NEIGHBOURHOOD_BLOCKS = 3
_CONSENSUS_SAMPLE_SIZE = 7


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets have Jaccard similarity >= ``threshold``.

    Texts are lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` consecutive
    words, compared by 64-bit hash; a shorter text yields one shingle of all its words.
    ``tolerance`` is both the maximum LSH false negative rate for a pair exactly at the threshold
    and the posterior probability below which a pair is pruned.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1
            and 0 < self.threshold < 1
            and 0 < self.tolerance < 1
        ):
            raise ValueError(
                "need at least one word, and a threshold and tolerance inside (0, 1)"
            )
        if not self.band_rows:
            raise ValueError(
                f"{NUM_MINHASHES} MinHash values cannot reach so low a threshold"
            )

    @cached_property
    def band_rows(self) -> int:
        """The maximum rows per band that keeps the false negative rate within the tolerance."""
        false_negative_rates = {
            n: (1 - self.threshold**n) ** _band_count(n)
            for n in range(1, NUM_MINHASHES + 1)
        }
        return max(
            (n for n, rate in false_negative_rates.items() if rate <= self.tolerance),
            default=0,
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to keep a pair, keyed by number of MinHash values compared.

        Under a uniform prior, m matches out of n give the posterior Beta(m + 1, n - m + 1). Its
        mass above t equals P(X <= m) for X ~ Binomial(n + 1, t).
        """
        t, min_matches = self.threshold, {}
        for n in range(
            _COMPARISON_BATCH_SIZE, NUM_MINHASHES + 1, _COMPARISON_BATCH_SIZE
        ):
            binomial_pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(
                posterior < self.tolerance for posterior in accumulate(binomial_pmf)
            )
        return min_matches


def _band_count(band_rows: int) -> int:
    return min(NUM_MINHASHES // band_rows, _MAX_BANDS)


class _Sketches:
    """Shingles, MinHash signatures and LSH band keys for texts with at least one word each."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        words = Words(pc.utf8_lower(texts))
        shingle_size = similarity.shingle_words
        word_counts = np.diff(words.offsets)
        padded_offsets = sizes_to_offsets(np.maximum(word_counts, shingle_size))
        padded_words = np.zeros(padded_offsets[-1], np.uint64)
        padded_words[concat_ranges(padded_offsets[:-1], word_counts)] = words.values
        shingle_counts = np.diff(padded_offsets) - shingle_size + 1
        self._shingles = ngram_hashes(padded_words, shingle_size)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
        self._offsets = sizes_to_offsets(shingle_counts)
        self._band_rows = similarity.band_rows

    @cached_property
    def signatures(self) -> np.ndarray:
        """The MinHash signature matrix, with one row per text."""
        odd_hashes = (mix64(self._shingles) >> np.uint64(32)).astype(
            np.uint32
        ) | np.uint32(1)
        starts = self._offsets[:-1]
        minhashes = [
            np.minimum.reduceat(odd_hashes * multiplier, starts)
            for multiplier in _MINHASH_MULTIPLIERS.astype(np.uint32)
        ]
        return np.column_stack(minhashes)

    @cached_property
    def bands(self) -> np.ndarray:
        """The LSH band keys, with one row per text."""
        num_hashes = _band_count(self._band_rows) * self._band_rows
        mixed_hashes = mix64(self.signatures * _MINHASH_MULTIPLIERS)[:, :num_hashes]
        return (
            mixed_hashes.reshape(len(mixed_hashes), -1, self._band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def shingle_set(self, row: int) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of one text."""
        shingles = np.sort(self._shingles[self._offsets[row] : self._offsets[row + 1]])
        return shingles[run_start_mask(shingles)]


def jaccard_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = 400,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Cluster near-duplicates and return each ``doc_id`` with its ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents at or above the threshold, including exact duplicates.
    ``class_id`` is the minimum id in the connected component. Null or blank texts have no links.
    Rows with the same id count as one document, using the text with the smallest digest; rows
    with a null id are dropped. A block holds about ``block_texts`` texts or ``block_bytes`` bytes,
    which bounds task memory without affecting the result.
    """
    texts = documents.filter(col("doc_id").isNotNull())
    texts = texts.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    non_blank_texts = texts.filter(col("text").rlike(r"[^ \t-\r]")).withColumn(
        "digest", _digest()
    )
    with create_temporary_folder(documents.sparkSession) as scratch:
        schema = "doc_id long, digest binary, n_bytes long, bands array<long>"
        sketches = map_batches(
            non_blank_texts, partial(_sketch_batches, similarity), schema
        )
        sketches = materialize(
            _first_row_per_key(sketches, "doc_id", "digest").drop("copies"), scratch
        )
        distinct_sketches = materialize(
            _first_row_per_key(sketches, "digest", "doc_id"), scratch
        )

        members = materialize(
            _build_neighbourhoods(distinct_sketches, block_texts, block_bytes), scratch
        )
        member_texts = _member_texts(texts, distinct_sketches, members, scratch)
        large_neighbourhoods = _flag_consensus_sample(
            materialize(_assign_large_neighbourhoods(members, block_bytes), scratch)
        )
        cliques = _find_cliques(
            member_texts.join(large_neighbourhoods, "doc_id"), similarity, scratch
        )
        tile_assignments = member_texts.join(
            _assign_tiles(members, cliques, block_bytes), "doc_id"
        )
        links = materialize(_links(tile_assignments, similarity), scratch)
        links = links.union(cliques.select("doc_id", "links", "clique"))
        components = connected_components(links.select("doc_id", "connected_to"))
        classes_by_digest = (
            distinct_sketches.join(
                components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            )
            .join(
                links.groupBy("doc_id").agg(F.sum("links").alias("links")),
                "doc_id",
                "left",
            )
            .select(
                "digest",
                coalesce("root", "doc_id").alias("class_id"),
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
            .filter("n_links > 0")
        )
        linked_docs = lookup_join(
            sketches.select("doc_id", "digest"), classes_by_digest, ["digest"], "inner"
        )
        linked_docs = materialize(linked_docs.drop("digest"))
    all_doc_ids = texts.select("doc_id").distinct()
    return all_doc_ids.join(linked_docs, "doc_id", "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def deduplicate_by_jaccard(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id row of each ``jaccard_classes`` cluster, preserving all columns."""
    canonical_ids = (
        jaccard_classes(documents, similarity)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    rows = documents.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "semi"
    )
    doc_window = Window.partitionBy("doc_id").orderBy(
        asc_nulls_last(_digest("row.text"))
    )
    return (
        rows.withColumn("place", row_number().over(doc_window))
        .filter("place = 1")
        .select("row.*")
    )


def _digest(text: str = "text") -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16)


def _first_row_per_key(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the first row per key by ``order_by``, with the key's row count as ``copies``."""
    other_columns = [name for name in rows.columns if name not in (key, order_by)]
    first_row = F.min(struct(order_by, *other_columns)).alias("first")
    by_key = rows.groupBy(key).agg(first_row, count("*").alias("copies"))
    return by_key.select(key, "first.*", "copies")


def _sketch_batches(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    for block in blocks(batches):
        bands = _Sketches(block["text"], similarity).bands
        yield {
            "doc_id": block["doc_id"],
            "digest": block["digest"],
            "n_bytes": pc.binary_length(block["text"]),
            "bands": pa.FixedSizeListArray.from_arrays(bands.ravel(), bands.shape[1]),
        }


def _build_neighbourhoods(
    distinct_sketches: DataFrame, block_texts: int, block_bytes: int
) -> DataFrame:
    """Group texts that share an LSH bucket under the bucket's minimum id (``leader``).

    ``band_bits`` is a bitmask of the bands that map the text to that neighbourhood, and ``room``
    is the block capacity the text uses, in bytes.
    """
    clamped_bytes = least(
        greatest("n_bytes", lit(block_bytes // block_texts)), lit(block_bytes)
    )
    buckets = posexplode("bands").alias("band", "bucket")
    entries = distinct_sketches.select("doc_id", clamped_bytes.alias("room"), buckets)
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    members = lookup_join(entries, bucket_stats.filter("n > 1"), ["bucket"], "inner")
    band_bits = expr("bit_or(shiftleft(1L, band))").alias("band_bits")
    return members.groupBy("leader", "doc_id", "room").agg(band_bits)


def _member_texts(
    texts: DataFrame,
    distinct_sketches: DataFrame,
    members: DataFrame,
    scratch: TemporaryFolder,
) -> DataFrame:
    """Materialize ``doc_id``, ``copies`` and ``text`` for members, the only texts read later."""
    member_keys = distinct_sketches.select("doc_id", "digest", "copies").join(
        members, "doc_id", "semi"
    )
    member_keys = materialize(member_keys, scratch)
    matched_texts = (
        bloom_filter_by_id(texts, member_keys)
        .join(member_keys, "doc_id")
        .filter(_digest() == col("digest"))
    )
    return materialize(matched_texts.select("doc_id", "copies", "text"), scratch)


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), block_count_col)


def _partition_and_sort(rows: DataFrame, keys: list[str]) -> DataFrame:
    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
    return partitioned.sortWithinPartitions(*keys, "doc_id")


def _iter_group_batches(
    batches: Batches, keys: list[str]
) -> Iterator[tuple[pa.Array, dict[str, np.ndarray], list[np.ndarray]]]:
    """Yield texts, the other columns and per-group row indices, a few groups at a time.

    The input must come from ``_partition_and_sort``.
    """
    for block in group_blocks(batches, keys, "text"):
        block = block.filter(
            run_start_mask(*(block[name].to_numpy() for name in [*keys, "doc_id"]))
        )
        columns = {
            name: block[name].to_numpy()
            for name in block.column_names
            if name != "text"
        }
        group_starts = np.flatnonzero(run_start_mask(*(columns[key] for key in keys)))
        yield block["text"], columns, np.split(np.arange(len(block)), group_starts[1:])


def _assign_large_neighbourhoods(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each text in any large neighbourhood to the one with the most bucket entries.

    Returns ``doc_id`` with that neighbourhood's ``leader`` and number of ``blocks``.
    """
    sizes = members.groupBy("leader").agg(
        ceil(F.sum("room") / block_bytes).alias("blocks"),
        F.sum(bit_count("band_bits")).alias("entries"),
    )
    large_neighbourhoods = lookup_join(
        members,
        sizes.filter(col("blocks") >= _LARGE_NEIGHBOURHOOD_BLOCKS),
        ["leader"],
        "inner",
    )
    largest = F.max(struct("entries", "leader", "blocks")).alias("crowd")
    return (
        large_neighbourhoods.groupBy("doc_id")
        .agg(largest)
        .select("doc_id", "crowd.leader", "crowd.blocks")
    )


def _flag_consensus_sample(neighbourhoods: DataFrame) -> DataFrame:
    """Sample a few texts per neighbourhood to build its consensus, and set ``witness`` to 1."""
    sample_hash = xxhash64(lit("witness"), "doc_id")
    sample_buckets = neighbourhoods.groupBy(
        "leader", pmod(sample_hash, lit(_CONSENSUS_SAMPLE_SIZE))
    )
    sampled = sample_buckets.agg(F.min(struct(sample_hash, "doc_id")).alias("first"))
    sample_flags = sampled.select("first.doc_id", lit(1).alias("witness"))
    return neighbourhoods.join(sample_flags, "doc_id", "left").fillna(0, "witness")


def _find_cliques(
    neighbourhoods: DataFrame, similarity: SimilarityConfig, scratch: TemporaryFolder
) -> DataFrame:
    """Return clique members with their intra-clique ``links`` and the minimum id as ``clique``.

    Each text is shuffled to one block of its neighbourhood. Only the consensus sample is
    replicated to every block.
    """
    keys = ["leader", "block"]
    all_blocks = sequence(lit(0), col("blocks") - 1)
    target_blocks = when(col("witness") == 1, all_blocks).otherwise(
        array(_block_id("blocks"))
    )
    replicated = neighbourhoods.withColumn("block", explode(target_blocks))
    clique_members = map_batches(
        _partition_and_sort(
            replicated.select(*keys, "witness", "doc_id", "copies", "text"), keys
        ),
        partial(_select_clique_members, similarity, keys),
        "leader long, doc_id long, copies long",
    )
    clique_members = materialize(clique_members.distinct(), scratch)
    clique_id = F.min("doc_id").alias("clique")
    clique_stats = clique_members.groupBy("leader").agg(
        clique_id, F.sum("copies").alias("n")
    )
    members_with_stats = lookup_join(clique_members, clique_stats, ["leader"], "inner")
    return materialize(
        members_with_stats.selectExpr("doc_id", "clique", "n - copies AS links"),
        scratch,
    )


def _select_clique_members(
    similarity: SimilarityConfig, keys: list[str], batches: Batches
) -> Iterator[Columns]:
    """Yield the rows of each block that belong to their neighbourhood's clique.

    The consensus is the c shingles present in a majority of the sampled texts. Two texts with a
    combined m missing and e extra shingles have an intersection of at least c - m and a union of
    at most c + e. They meet the threshold t if m + t e <= (1 - t) c, so each text is allowed half
    of that budget.
    """
    t = similarity.threshold
    for texts, columns, groups in _iter_group_batches(batches, keys):
        sketches, is_member = _Sketches(texts, similarity), np.zeros(len(texts), bool)
        for rows in groups:
            shingle_sets = [sketches.shingle_set(row) for row in rows]
            sample_sets = list(compress(shingle_sets, columns["witness"][rows]))
            shingles, counts = np.unique(
                np.concatenate(sample_sets), return_counts=True
            )
            consensus = shingles[2 * counts > len(sample_sets)]
            sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
            in_consensus = np.isin(np.concatenate(shingle_sets), consensus)
            intersection_sizes = np.add.reduceat(
                in_consensus, sizes_to_offsets(sizes)[:-1], dtype=np.int64
            )
            deviation = (
                len(consensus) - intersection_sizes + t * (sizes - intersection_sizes)
            )
            is_member[rows] = 2 * deviation < (1 - t - 1e-9) * len(consensus)
        yield {name: column[is_member] for name, column in columns.items()}


def _assign_tiles(
    members: DataFrame, cliques: DataFrame, block_bytes: int
) -> DataFrame:
    """Return tile assignments (``seats``) for each text with a candidate outside its ``clique``.

    An assignment holds the neighbourhood's ``leader``, the text's ``block``, the number of blocks
    to compare it with (``meets``) and its ``band_bits``. If the largest clique exceeds one block,
    it gets the trailing blocks, which are not compared with each other. A text outside any clique
    is treated as a singleton clique.
    """
    members = members.join(cliques.select("doc_id", "clique"), "doc_id", "left")
    members = members.withColumn("clique", coalesce("clique", "doc_id"))
    clique_sizes = members.groupBy("leader", "clique").agg(F.sum("room").alias("room"))
    neighbourhood_sizes = clique_sizes.groupBy("leader").agg(
        F.max(struct("room", "clique")).alias("main"), F.sum("room").alias("room")
    )
    isolate_main_clique = col("main.room") > block_bytes
    isolated_bytes = when(isolate_main_clique, col("main.room")).otherwise(0)
    neighbourhood_sizes = neighbourhood_sizes.filter(
        col("room") > col("main.room")
    ).select(
        "leader",
        when(isolate_main_clique, col("main.clique")).alias("main"),
        ceil((col("room") - isolated_bytes) / block_bytes).alias("mixed"),
        ceil(isolated_bytes / block_bytes).alias("apart"),
    )
    in_main_clique = col("clique") == col("main")
    num_mixed_blocks = col("mixed")
    assignment = struct(
        "leader",
        when(in_main_clique, num_mixed_blocks + _block_id("apart"))
        .otherwise(_block_id("mixed"))
        .alias("block"),
        when(in_main_clique, num_mixed_blocks)
        .otherwise(num_mixed_blocks + col("apart"))
        .alias("meets"),
        "band_bits",
    )
    members_with_sizes = lookup_join(members, neighbourhood_sizes, ["leader"], "inner")
    return members_with_sizes.groupBy("doc_id", "clique").agg(
        collect_list(assignment).alias("seats")
    )


def _links(seats: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each linked text's ``links`` count and component root (``connected_to``) per tile."""
    tile_keys = ["leader", "low", "high"]
    payload_columns = ["doc_id", "clique", "copies", "text"]
    assignments = seats.select(*payload_columns, inline("seats"))
    replicated = assignments.withColumn(
        "other", explode(sequence(lit(0), col("meets") - 1))
    )
    block_pair = {"low": least("block", "other"), "high": greatest("block", "other")}
    return map_batches(
        _partition_and_sort(
            replicated.withColumns(block_pair).select(
                *tile_keys, "block", "band_bits", *payload_columns
            ),
            tile_keys,
        ),
        partial(_link_tiles, similarity, tile_keys),
        "doc_id long, links long, connected_to long",
    )


def _link_tiles(
    similarity: SimilarityConfig, tile: list[str], batches: Batches
) -> Iterator[Columns]:
    for texts, columns, tiles in _iter_group_batches(batches, tile):
        doc_ids = columns["doc_id"]
        cliques = columns["clique"]
        copies = columns["copies"]
        sketches = _Sketches(texts, similarity)
        pairs = []
        for rows in tiles:
            block_rows = (
                rows[columns["block"][rows] == columns[side][rows]] for side in tile[1:]
            )
            left, right = _find_candidate_pairs(
                sketches.bands, columns["band_bits"], *block_rows
            )
            is_cross_clique = cliques[left] != cliques[right]
            left, right = prune_candidate_pairs(
                sketches.signatures,
                left[is_cross_clique],
                right[is_cross_clique],
                similarity,
            )
            pairs.append(_verify_pairs(sketches, left, right, similarity.threshold))
        left, right = (np.concatenate(side) for side in zip(*pairs))
        link_counts = np.zeros(len(texts), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = _find_component_roots(len(texts), left, right)
        is_linked = link_counts > 0
        yield {
            "doc_id": doc_ids[is_linked],
            "links": link_counts[is_linked],
            "connected_to": doc_ids[roots[is_linked]],
        }


def _find_candidate_pairs(
    bands: np.ndarray,
    band_bits: np.ndarray,
    low_rows: np.ndarray,
    high_rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose first matching band maps to this tile, so each is compared once."""
    band_matches = bands[low_rows, None] == bands[high_rows]
    is_candidate = band_matches.any(axis=2) & (
        band_bits[low_rows, None] >> band_matches.argmax(axis=2) & 1 == 1
    )
    left, right = np.nonzero(
        np.triu(is_candidate, 1)
        if np.array_equal(low_rows, high_rows)
        else is_candidate
    )
    return low_rows[left], high_rows[right]


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures in batches, dropping pairs unlikely to meet the threshold after each."""
    match_counts = np.zeros(len(left), np.int64)
    for num_compared, min_matches in similarity.least_matches.items():
        minhashes = signatures[:, num_compared - _COMPARISON_BATCH_SIZE : num_compared]
        match_counts += np.count_nonzero(minhashes[left] == minhashes[right], axis=1)
        is_candidate = match_counts >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        match_counts = match_counts[is_candidate]
    return left, right


def _verify_pairs(
    sketches: _Sketches, left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs whose exact Jaccard similarity meets the threshold. Expects ``left`` sorted."""
    if not len(left):
        return left, right
    rows, (left_indices, right_indices) = np.unique([left, right], return_inverse=True)
    shingle_sets = [sketches.shingle_set(row) for row in rows]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = sizes_to_offsets(sizes)
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    last_seen_in = np.full(len(vocabulary), -1, np.int32)
    intersection_sizes = np.empty(len(left), np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(left_indices)), len(left_indices)]
    ):
        text_index = left_indices[start]
        candidates = right_indices[start:end]
        last_seen_in[shingle_ids[offsets[text_index] : offsets[text_index + 1]]] = (
            text_index
        )
        is_shared = (
            last_seen_in[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == text_index
        )
        candidate_starts = sizes_to_offsets(sizes[candidates])[:-1]
        intersection_sizes[start:end] = np.add.reduceat(
            is_shared, candidate_starts, dtype=np.int64
        )
    is_linked = (
        intersection_sizes
        / (sizes[left_indices] + sizes[right_indices] - intersection_sizes)
        >= threshold
    )
    return left[is_linked], right[is_linked]


def _find_component_roots(
    num_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum row index in each row's connected component."""
    roots = np.arange(num_rows)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
