"""Find lines within a bounded edit distance of an earlier line by joining on deletion neighbourhoods.

Two lines within k edits become equal when up to k characters are deleted from each (Bocek et al.,
"Fast Similarity Search in Large Dictionaries", 2007). Each line emits all its deletion variants as
hashed join keys, and matching candidates are verified by edit distance. Each key is aggregated to its
earliest line before the join, so a large cluster of similar lines does not cause a quadratic blowup.

A variant records its deletions in `gaps`. Each gap is encoded as its position in the variant times
k, plus the number of earlier gaps at that position.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import bind_once
from tillhouse.operators.joins import lookup_join, get_shuffle_partitions
from tillhouse.sources.files import ScratchSpace

# Lines are sliced as UTF-32, whose fixed width allows indexing a character without scanning from the start.
_CHAR_BYTES = 4
# A key is the XOR of a text's chunk hashes, so a deletion rehashes one chunk instead of the whole line.
_CHUNK = 256


def find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the rows whose `line` is within `max_edits` of a line with a lower `rank`.

    `lines` must be materialized and distinct by `line`. A row is returned once per verified match.
    """
    repartitioned = lines.select("rank", "line").repartition(
        get_shuffle_partitions(lines), "rank"
    )
    variants = scratch.store(_generate_deletion_variants(repartitioned, max_edits))
    variant_flags = variants.groupBy("variant").agg(
        (F.min("rank") < F.max("rank")).alias("is_shared")
    )
    shared_hashes = scratch.store(variant_flags.where("is_shared").select("variant"))
    shared_variants = scratch.store(
        lookup_join(variants, shared_hashes, "variant", "semi")
    )

    index_keys, probe_keys = _variant_join_keys(max_edits)
    index_df = shared_variants.select(
        F.explode(index_keys).alias("meeting"), F.struct("rank", "gaps").alias("other")
    )
    probe_df = shared_variants.select(
        F.explode(probe_keys).alias("meeting"), "rank", "gaps"
    )
    matches = lookup_join(
        probe_df,
        index_df.groupBy("meeting").agg(F.min("other").alias("other")),
        "meeting",
    )
    # The two lines can differ only between the first and last of their combined gaps.
    combined_gaps = F.concat("gaps", "other.gaps")
    edit_span = F.struct(
        F.coalesce(F.floor(F.array_min(combined_gaps) / max_edits), F.lit(0))
        .cast("int")
        .alias("start"),
        F.coalesce(
            F.floor(F.array_max(combined_gaps) / max_edits) + F.size("gaps"), F.lit(0)
        )
        .cast("int")
        .alias("end"),
    )
    candidate_pairs = scratch.store(
        matches.where(F.col("other.rank") < F.col("rank"))
        .groupBy("rank", F.col("other.rank").alias("earlier"))
        .agg(F.min(edit_span).alias("edited"))
    )
    earlier_lines = lines.select(
        F.col("rank").alias("earlier"), F.col("line").alias("earlier_line")
    )
    line_pairs = lookup_join(
        lookup_join(candidate_pairs, earlier_lines, "earlier"),
        lines,
        "rank",
        origin=candidate_pairs,
    )
    is_near_duplicate = _is_within_edit_distance(
        F.col("line"), F.col("earlier_line"), F.col("edited"), max_edits
    )
    return line_pairs.where(is_near_duplicate).select(*lines.columns)


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return `rank`, hashed `variant` and `gaps` for every way to delete up to `max_edits` characters from a line."""
    chars, position = F.col("chars"), F.col("at")
    empty_gaps = F.array().cast("array<bigint>").alias("gaps")
    levels = [
        lines.select("rank", F.encode("line", "UTF-32").alias("chars"), empty_gaps)
    ]
    for _ in range(max_edits - 1):
        positions_df = (
            levels[-1]
            .withColumn("at", F.explode(F.sequence(F.lit(0), _char_count(chars))))
            .where(position < _char_count(chars))
        )
        levels.append(
            _record_deletion(positions_df, max_edits).select(
                "rank", _delete_char(chars, position).alias("chars"), "gaps"
            )
        )
    variant_hash = _xor_hashes(_chunk_hashes(chars, _char_count(chars)))
    hashed_variants = reduce(DataFrame.unionByName, levels).select(
        "rank", variant_hash, "gaps"
    )
    return _hash_final_deletions(levels[-1], max_edits).union(hashed_variants)


def _hash_final_deletions(variants: DataFrame, max_edits: int) -> DataFrame:
    """Hash the variants that have one more deletion, without constructing their text.

    Chunks before the deletion are unchanged, and chunks after it shift by one character.
    """
    chars = F.col("chars")
    length = _char_count(F.col("chars"))

    def build_chunks(hashes: Column) -> Column:
        unshifted, shifted = hashes[0], hashes[1]

        def build_chunk(_: Column, chunk_index: Column) -> Column:
            other_hashes = F.concat(
                F.slice(unshifted, 1, chunk_index),
                F.slice(shifted, chunk_index + 2, F.size(shifted)),
            )
            chunk_chars = _slice_chars(chars, chunk_index * _CHUNK, _CHUNK + 1)
            return F.struct(
                chunk_index.alias("chunk"),
                chunk_chars.alias("piece"),
                _xor_hashes(other_hashes).alias("others"),
            )

        return F.transform(unshifted, build_chunk)

    hashes = F.array(
        _chunk_hashes(chars, length - 1), _chunk_hashes(chars, length - 1, shift=1)
    )
    positions_df = (
        variants.where(length > 0)
        .select("rank", "gaps", F.inline(bind_once(hashes, build_chunks)))
        .withColumn(
            "within",
            F.explode(
                F.sequence(
                    F.lit(0), F.least(_char_count(F.col("piece")), F.lit(_CHUNK)) - 1
                )
            ),
        )
        .withColumn("at", F.col("chunk") * _CHUNK + F.col("within"))
    )
    variant_hash = F.xxhash64(
        "chunk", _delete_char(F.col("piece"), F.col("within"))
    ).bitwiseXOR(F.col("others"))
    return _record_deletion(positions_df, max_edits).select(
        "rank", variant_hash.alias("variant"), "gaps"
    )


def _record_deletion(positions_df: DataFrame, max_edits: int) -> DataFrame:
    """Append the deletion at position `at` to `gaps`. Deleting only left to right yields each combination once."""
    position = F.col("at").cast("bigint")
    last_gap = F.coalesce(F.array_max("gaps"), F.lit(-1))
    updated_gaps = F.array_append(
        "gaps", F.greatest(position * max_edits, last_gap + 1)
    )
    return positions_df.where(position >= F.floor(last_gap / max_edits)).withColumn(
        "gaps", updated_gaps
    )


def _variant_join_keys(max_edits: int) -> tuple[Column, Column]:
    """Return the keys a variant is indexed under, and the keys it uses to probe for an earlier variant.

    A gap on both sides is one substitution; any other gap is one insertion or deletion. A key therefore
    encodes the indexed variant's gap count, plus as many shared gaps as are needed to stay within `max_edits`.
    """
    gap_counts = range(max_edits + 1)

    def build_keys(n_gaps: int, n_indexed: int, n_shared: int) -> list[Column]:
        gap_subsets = combinations(
            [F.get("gaps", index) for index in range(n_gaps)], n_shared
        )
        return [
            F.xxhash64("variant", F.lit(n_indexed), *subset) for subset in gap_subsets
        ]

    def select_by_gap_count(key_lists: list[list[Column]]) -> Column:
        return F.coalesce(
            *(
                F.when(F.size("gaps") == n_gaps, F.array(*keys))
                for n_gaps, keys in enumerate(key_lists)
            )
        )

    index_keys = [
        [
            key
            for n_shared in range(n_gaps + 1)
            for key in build_keys(n_gaps, n_gaps, n_shared)
        ]
        for n_gaps in gap_counts
    ]
    probe_keys = [
        [
            key
            for n_indexed in gap_counts
            for key in build_keys(
                n_gaps, n_indexed, max(n_gaps + n_indexed - max_edits, 0)
            )
        ]
        for n_gaps in gap_counts
    ]
    return select_by_gap_count(index_keys), select_by_gap_count(probe_keys)


def _is_within_edit_distance(
    line: Column, other: Column, edit_span: Column, max_edits: int
) -> Column:
    """Check that two lines are equal outside `edit_span` (offsets into `line`) and within `max_edits` inside it.

    Spark's `levenshtein` takes quadratic time even with a threshold, so it is applied only to that span.
    """
    prefix_len = edit_span["start"]
    suffix_len = F.length(line) - edit_span["end"]
    substrings = (
        F.substring(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
        for text in (line, other)
    )
    ends_match = (F.left(line, prefix_len) == F.left(other, prefix_len)) & (
        F.right(line, suffix_len) == F.right(other, suffix_len)
    )
    return (
        ends_match
        & (F.length(other) >= prefix_len + suffix_len)
        & (F.levenshtein(*substrings, max_edits) >= 0)
    )


def _char_count(chars: Column) -> Column:
    return (F.octet_length(chars) / _CHAR_BYTES).cast("int")


def _slice_chars(chars: Column, start: Column, count: int) -> Column:
    return F.substring(chars, start * _CHAR_BYTES + 1, count * _CHAR_BYTES)


def _delete_char(chars: Column, position: Column) -> Column:
    return F.overlay(chars, F.lit(b""), position * _CHAR_BYTES + 1, _CHAR_BYTES)


def _chunk_hashes(chars: Column, length: Column, shift: int = 0) -> Column:
    """Return the chunk hashes of a text of `length` characters starting at offset `shift`."""
    chunk_indices = F.sequence(F.lit(0), F.floor(length / _CHUNK).cast("int"))

    def hash_chunks(text: Column) -> Column:
        return F.transform(
            chunk_indices,
            lambda index: F.xxhash64(
                index, _slice_chars(text, index * _CHUNK + shift, _CHUNK)
            ),
        )

    return bind_once(chars, hash_chunks)


def _xor_hashes(hashes: Column) -> Column:
    return F.aggregate(
        hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
