"""Group near-duplicate documents using HyperMinHash sketches of word shingles.

1. Documents with identical shingle sets are deduplicated, with the lowest id as representative.
2. Sketches are split into LSH bands, and documents that match in a band share a bucket.
3. Each bucket's members are compared with one pivot. This links most of a near-duplicate group at
   linear cost, and is repeated with new pivots while it makes enough progress.
4. Buckets that stay large, as with pages sharing a template, are pruned of members with too many
   unique shingles to reach the threshold with any other member. Pivot comparison then resumes.
5. Members of a bucket that are still in different components are compared pairwise, in tiles of
   bounded size. No bucket is capped, and no link that would change a component is lost.

Each comparison first estimates the similarity from the sketches, then verifies it on the full sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.graphs.components import find_connected_components
from stancelens.llm import hyperminhash
from stancelens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    find,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from stancelens.llm.documents import (
    first_per_key,
    select_texts_with_id,
    deduplicate_by_id,
    text_tiebreaker,
)
from stancelens.llm.hyperminhash import N_BUCKETS, REGISTER_DTYPE
from stancelens.llm.runtime import Batches, map_batches, map_groups
from stancelens.llm.words import RollingHash, chunk_bounds, split_words, text_chunks
from stancelens.operators.spreading import join_lookup
from stancelens.workspace import materialize

_SKETCHES_AT_ONCE = 2048
_SHINGLES_AT_ONCE = 1 << 20
_SHINGLES_PER_SEAT = 4096
# Pivot passes stop paying off below this many blocks per member, or when a pass leaves more than
# this fraction of the work.
_FEW_BLOCKS, _LITTLE_PROGRESS = 8, 0.7
_LINKS = "id long, other long"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_miss_rate: float = 5e-6,
    block_documents: int = 256,
) -> DataFrame:
    """Link documents whose shingles have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the connected component)
    and ``kept`` (whether the document has that id). Text is split on ASCII whitespace, and A-Z is
    lowercased. Pairs below the threshold are never linked. LSH banding misses at most
    ``max_miss_rate`` of the pairs exactly at the threshold, and far fewer above it. Each task holds
    two blocks of about ``block_documents`` documents.

    A text shorter than one shingle counts as a single shingle. Null or blank texts have no shingles
    and are never linked; long texts are not truncated. Rows are deduplicated by id as in
    ``deduplicate_by_id``, and rows with a null id are dropped. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    band_width = hyperminhash.registers_per_band(threshold, max_miss_rate)
    matcher = _Judge(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000), band_width
    )
    texts = select_texts_with_id(docs, id_column, text_column)
    raw_sketches = map_batches(
        texts.withColumn("version", text_tiebreaker("text")),
        matcher.sketch,
        "id long, version long, n_shingles long, digest binary, registers binary",
    )
    sketches = materialize(first_per_key(raw_sketches, "id", "version"))
    duplicates = materialize(_copies(sketches))
    representatives = sketches.filter(F.col("n_shingles") > 0).join(
        duplicates, "id", "left_anti"
    )
    members = materialize(_find_candidate_buckets(representatives, band_width))
    candidates = materialize(
        deduplicate_by_id(
            texts.join(members.select("id").distinct(), "id", "left_semi"), "id", "text"
        ).join(sketches.select("id", "n_shingles", "registers"), "id")
    )
    roots = _find_duplicate_components(matcher, members, candidates, block_documents)
    nodes = sketches.join(duplicates, "id", "left").withColumn(
        "node", F.coalesce("original", "id")
    )
    component = F.coalesce("root", "node")
    return join_lookup(nodes.select("id", "n_shingles", "node"), roots, "node").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _copies(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``id`` to ``original``, the lowest id with an identical shingle set."""
    digests = sketches.filter(F.col("n_shingles") > 0).select("id", "digest")
    representatives = _min_id_per_duplicate_key(digests, "digest", "original")
    pairs = join_lookup(digests, representatives, "digest", "inner")
    return pairs.filter(F.col("id") > F.col("original")).select("id", "original")


def _find_candidate_buckets(sketches: DataFrame, band_width: int) -> DataFrame:
    """Return ``bucket``, ``band``, ``id`` and ``pivot`` (lowest id) for multi-member buckets."""
    n_bytes = band_width * REGISTER_DTYPE.itemsize
    buckets = [
        F.xxhash64(F.lit(band), F.substring("registers", band * n_bytes + 1, n_bytes))
        for band in range(N_BUCKETS // band_width)
    ]
    banded = sketches.select(
        "id", F.posexplode(F.array(*buckets)).alias("band", "bucket")
    )
    return join_lookup(
        banded, _min_id_per_duplicate_key(banded, "bucket", "pivot"), "bucket", "inner"
    )


def _min_id_per_duplicate_key(
    rows: DataFrame, key: str, output_column: str
) -> DataFrame:
    groups = rows.groupBy(key).agg(
        F.min("id").alias(output_column), F.count("*").alias("n")
    )
    return groups.filter(F.col("n") > 1).drop("n")


def _find_duplicate_components(
    matcher: "_Judge", members: DataFrame, candidates: DataFrame, block_size: int
) -> DataFrame:
    """Return ``node`` and ``root`` for each candidate that is connected to a lower id."""
    roots = None
    previous_work = float("inf")
    is_pruned = False
    for iteration in count():
        links = _link_to_pivots(matcher, members, candidates)
        roots = find_connected_components(
            links if roots is None else links.union(roots)
        )
        members = materialize(
            _find_unresolved_members(members, roots, candidates, iteration)
        )
        n_members, work = members.agg(F.count("*"), F.sum("minor_seats")).first()
        if not n_members:
            return roots
        is_stalled = work > _LITTLE_PROGRESS * previous_work
        if work < _FEW_BLOCKS * block_size * n_members or (is_stalled and is_pruned):
            return find_connected_components(
                _links_in_tiles(matcher, members, candidates, block_size).union(roots)
            )
        if is_stalled:
            members = materialize(
                _filter_linkable_members(matcher, members, candidates)
            )
            is_pruned = True
        previous_work = work


def _link_to_pivots(
    matcher: "_Judge", members: DataFrame, candidates: DataFrame
) -> DataFrame:
    pairs = (
        members.filter(F.col("id") != F.col("pivot")).select("id", "pivot").distinct()
    )
    pivots = candidates.select(F.col("id").alias("pivot"), F.struct("*").alias("other"))
    candidate_pairs = join_lookup(
        pairs.join(candidates, "id"), pivots, "pivot", "inner"
    )
    return map_batches(candidate_pairs, matcher.link_pairs, _LINKS)


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, candidates: DataFrame, iteration: int
) -> DataFrame:
    """Return the members of buckets that still span multiple components without their pivot.

    ``seats`` is a document's weight towards the block size: 1, or more for a long document.
    ``major`` is the bucket's largest component by weight. The new ``pivot`` is chosen
    pseudorandomly.
    """
    labels = candidates.join(roots.toDF("id", "root"), "id", "left").select(
        "id",
        F.coalesce("root", "id").alias("component"),
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_SEAT).alias("seats"),
    )
    non_pivots = members.filter(F.col("id") != F.col("pivot")).select(
        "bucket", "band", "id"
    )
    labeled = non_pivots.join(labels, "id")
    sampling_hash = F.xxhash64("id", "bucket", F.lit(iteration))
    unresolved_buckets = (
        labeled.groupBy("bucket", "component")
        .agg(F.sum("seats").alias("seats"), F.min_by("id", sampling_hash).alias("id"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("seats", "component")).alias("major"),
            (F.sum("seats") - F.max("seats")).alias("minor_seats"),
            F.min_by("id", sampling_hash).alias("pivot"),
        )
        .filter(F.col("minor_seats") > 0)
    )
    return join_lookup(labeled, unresolved_buckets, "bucket", "inner")


def _filter_linkable_members(
    matcher: "_Judge", members: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Keep members that could match within their bucket, and pick the likeliest as ``pivot``.

    At threshold t, sets of sizes a and b match only if they share at least t / (1 + t) of a + b.
    Shingles unique to a document can't be shared, which gives an upper bound, ``reach``, on the
    size of its matches. In a matching pair, the smaller document's bound is therefore at least its
    own size, and each document's bound is at least the other's size.
    """
    member_docs = candidates.join(members.select("id").distinct(), "id", "left_semi")
    shingles = map_batches(
        member_docs.select("id", "text"), matcher.list_shingles, "id long, shingle long"
    )
    doc_freqs = shingles.groupBy("shingle").agg(
        F.min("id").alias("id"), F.count("*").alias("n")
    )
    unique_counts = (
        doc_freqs.filter(F.col("n") == 1)
        .groupBy("id")
        .agg(F.count("*").alias("n_unshared"))
    )
    size = F.col("n_shingles")
    max_match_size = F.col("reach")
    numerator, denominator = matcher.threshold.as_integer_ratio()
    max_pair_size = (
        (size - F.zeroifnull("n_unshared")) * (numerator + denominator) / numerator
    )
    bounds = member_docs.join(unique_counts, "id", "left").withColumn(
        "reach", max_pair_size - size
    )
    bounds = materialize(bounds.select("id", "n_shingles", "reach"))
    member_bounds = members.select("bucket", "band", "id").join(bounds, "id")
    bucket_bounds = (
        member_bounds.filter(max_match_size >= size)
        .groupBy("bucket")
        .agg(
            F.min(size).alias("least_size"),
            F.max(max_match_size).alias("greatest_reach"),
            F.max_by("id", F.struct(max_match_size, "id")).alias("pivot"),
        )
    )
    return (
        join_lookup(member_bounds, bucket_bounds, "bucket", "inner")
        .filter(
            (max_match_size >= F.col("least_size")) & (size <= F.col("greatest_reach"))
        )
        .select("bucket", "band", "id", "pivot")
    )


def _links_in_tiles(
    matcher: "_Judge", members: DataFrame, candidates: DataFrame, block_size: int
) -> DataFrame:
    """Return links that connect all components with matching documents in the same bucket.

    A tile is a pair of blocks from one bucket. The largest component gets its own blocks, numbered
    last, which don't need to be compared with each other.
    """
    n_minor = F.ceil(F.col("minor_seats") / block_size)
    n_major = F.ceil(F.col("major.seats") / block_size)
    is_major = F.col("component") == F.col("major.component")
    id_hash = F.xxhash64("id")
    block_id = F.when(is_major, n_minor + F.pmod(id_hash, n_major)).otherwise(
        F.pmod(id_hash, n_minor)
    )
    n_tiles = F.when(is_major, n_minor).otherwise(n_minor + n_major)
    tiles = (
        members.join(candidates.drop("text"), "id")
        .select(
            "*",
            block_id.alias("block"),
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("met"),
        )
        .select(
            F.xxhash64(
                "bucket", F.least("block", "met"), F.greatest("block", "met")
            ).alias("tile"),
            F.signum(F.col("block") - F.col("met")).cast("byte").alias("side"),
            *("band", "id", "component", "n_shingles", "registers"),
        )
    )
    prefiltered = map_groups(
        tiles,
        "tile",
        matcher.screen_tile,
        "tile long, id long, component long, partners binary",
    )
    with_texts = join_lookup(
        prefiltered, candidates.select("id", "text"), "id", "inner"
    )
    return map_groups(with_texts, "tile", matcher.link_tile, _LINKS)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct 64-bit shingle fingerprints of each text, in ascending order."""
    for chunk_start, chunk_stop in chunk_bounds(texts):
        words = split_words(pc.ascii_lower(texts[chunk_start:chunk_stop]))
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
        widths = np.repeat(lengths.clip(max=shingle_words), counts)
        hashes = RollingHash(words.hashes()).of(
            concat_ranges(words.offsets[:-1], counts), widths
        )
        for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
            sorted_hashes = np.sort(hashes[start:stop])
            yield sorted_hashes[find_run_offsets(sorted_hashes)[:-1]]


def _unpack_sketches(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    registers = (
        flatten_bytes(rows["registers"])[0].view(REGISTER_DTYPE).reshape(-1, N_BUCKETS)
    )
    return registers, rows["n_shingles"].to_numpy()


@dataclass(frozen=True)
class _Judge:
    """Executor-side operations for sketching documents and checking their similarity."""

    shingle_words: int
    threshold: Fraction
    band_width: int

    def sketch(self, batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            for start in range(0, len(chunk), _SKETCHES_AT_ONCE):
                rows = chunk[start : start + _SKETCHES_AT_ONCE]
                sets = list(shingle_sets(rows["text"], self.shingle_words))
                sizes = np.array([len(shingles) for shingles in sets])
                registers = hyperminhash.sketch(
                    np.concatenate(sets), lengths_to_offsets(sizes)
                )
                yield pa.record_batch(
                    {
                        "id": rows["id"],
                        "version": rows["version"],
                        "n_shingles": sizes,
                        "digest": [
                            xxhash.xxh3_128_digest(shingles) for shingles in sets
                        ],
                        "registers": to_binary_array(
                            registers, np.arange(len(sets) + 1) * N_BUCKETS
                        ),
                    }
                )

    def list_shingles(self, batches: Batches) -> Batches:
        """Yield one row per distinct shingle of each document."""
        for rows in text_chunks(batches):
            sets = list(shingle_sets(rows["text"], self.shingle_words))
            ids = np.repeat(rows["id"].to_numpy(), [len(shingles) for shingles in sets])
            yield pa.record_batch(
                {"id": ids, "shingle": np.concatenate(sets).view(np.int64)}
            )

    def link_pairs(self, batches: Batches) -> Batches:
        """Yield a link for each row that is similar to its ``other`` document."""
        for rows in text_chunks(batches):
            others = pa.RecordBatch.from_struct_array(rows["other"])
            (left, left_sizes), (right, right_sizes) = _unpack_sketches(
                rows
            ), _unpack_sketches(others)
            is_candidate = self._is_plausible(left, right, left_sizes, right_sizes)
            rows, others = rows.filter(is_candidate), others.filter(is_candidate)
            sets = (
                shingle_sets(side["text"], self.shingle_words)
                for side in (rows, others)
            )
            is_match = [
                self._is_similar(shingles, [other])[0] for shingles, other in zip(*sets)
            ]
            links = pa.record_batch({"id": rows["id"], "other": others["id"]})
            yield links.filter(np.array(is_match, bool))

    def screen_tile(self, tile: pa.RecordBatch) -> Batches:
        """Yield the documents in pairs that pass the sketch prefilter.

        One document of each pair lists the other in ``partners``.
        """
        ids, components, sides = (
            tile[name].to_numpy() for name in ("id", "component", "side")
        )
        registers, sizes = _unpack_sketches(tile)
        left = np.flatnonzero(sides <= 0)
        right = np.flatnonzero(sides >= 0)
        compare_components = np.not_equal if sides.any() else np.less
        pair_mask = compare_components(components[left, None], components[right])
        # Compare a pair that shares several buckets only in its first matching band.
        prior_registers = registers[:, : pc.min(tile["band"]).as_py() * self.band_width]
        bands = prior_registers.reshape(len(ids), -1, self.band_width) @ mix64(
            np.arange(self.band_width) + 1
        )
        for band in bands.T:
            pair_mask &= band[left, None] != band[right]
        partners = dict.fromkeys(range(len(ids)), b"")
        is_candidate = np.zeros(len(ids), bool)
        for row in np.flatnonzero(pair_mask.any(axis=1)):
            index, others = left[row], right[pair_mask[row]]
            sketches = registers[index], registers[others], sizes[index], sizes[others]
            if len(others := others[self._is_plausible(*sketches)]):
                partners[index] = ids[others].tobytes()
                is_candidate[index] = is_candidate[others] = True
        if is_candidate.any():
            partner_ids = pa.array(partners.values(), pa.binary())
            columns = tile.select(["tile", "id", "component"]).append_column(
                "partners", partner_ids
            )
            yield columns.filter(is_candidate)

    def link_tile(self, tile: pa.RecordBatch) -> Batches:
        """Verify the pairs from ``screen_tile``, skipping those already in the same component."""
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        old_components = tile["component"].to_numpy()
        sets = list(shingle_sets(tile["text"], self.shingle_words))
        components = old_components.copy()
        for index, partner_ids in enumerate(tile["partners"].to_pylist()):
            others = np.searchsorted(ids, np.frombuffer(partner_ids, np.int64))
            if len(others := others[components[others] != components[index]]):
                matches = others[
                    self._is_similar(sets[index], [sets[other] for other in others])
                ]
                if len(matches):
                    to_merge = components[np.append(matches, index)]
                    components[np.isin(components, to_merge)] = to_merge.min()
        yield pa.record_batch({"id": old_components, "other": components}).filter(
            old_components != components
        )

    def _is_plausible(self, *sketches_and_sizes: np.ndarray) -> np.ndarray:
        estimates = hyperminhash.estimate_jaccard(*sketches_and_sizes)
        return estimates >= hyperminhash.jaccard_lower_bound(float(self.threshold))

    def _is_similar(self, shingles: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        results = []
        step = -(-_SHINGLES_AT_ONCE // len(shingles))
        for start in range(0, len(others), step):
            sizes = np.array([len(other) for other in others[start : start + step]])
            is_shared, _ = find(np.concatenate(others[start : start + step]), shingles)
            intersection = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
            )
            union = len(shingles) + sizes - intersection
            results.append(
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )
        return np.concatenate(results)
