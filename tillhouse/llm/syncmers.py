"""Document fingerprints from closed syncmers (Edgar, 2021), implemented as native Spark expressions.

A k-mer is k consecutive symbols. It is a closed syncmer if its s-mer with the minimum hash is
the first or the last one. This depends only on the k-mer, so a passage has the same anchors in
every text that contains it. About 2 in k - s + 1 positions are anchors, and any 2k - s - 1
consecutive symbols contain at least one.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import bind_once, sanitized_text

# Thai, kana and CJK ideographs: scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF"
# Patterns that match one symbol. The word pattern treats each character of an unspaced script as its own symbol.
WORD_PATTERN = (
    rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
)
CHARACTER_PATTERN = r"(?s)."


def with_fingerprints(
    docs: DataFrame, k: int = 6, s: int = 2, symbol: str = WORD_PATTERN
) -> DataFrame:
    """Add each text's `anchors` (see `closed_syncmers`) and their digest, `fingerprint`.

    Rows are processed independently, so null or duplicate ids and duplicate rows have no effect. Empty input
    produces empty output. A null or empty text has no anchors, and runtime is linear in the text length.
    Existing `anchors` and `fingerprint` columns are overwritten; all other columns are preserved.
    """
    with_anchors_df = docs.withColumn(
        "anchors", closed_syncmers(sanitized_text(), k, s, symbol)
    )
    return with_anchors_df.withColumn("fingerprint", digest_anchors(F.col("anchors")))


def closed_syncmers(
    text: Column, k: int = 6, s: int = 2, symbol: str = WORD_PATTERN
) -> Column:
    """Return a text's anchors in order, as structs of the k-mer's `hash` and its `position` in symbols.

    A k-mer also qualifies if its first or last s-mer ties for the minimum. A text too short to contain a
    closed syncmer gets a single anchor for the whole text, and a text without symbols gets none.
    """
    if not 0 < s < k:
        raise ValueError(f"The inner length must be between 1 and {k - 1}, not {s}")
    last_offset = k - s

    def make_anchor(kmer_hash: Column, position: Column) -> Column:
        return F.struct(kmer_hash.alias("hash"), position.alias("position"))

    def select_syncmers(smer_hashes: Column) -> Column:
        def is_closed_syncmer(pos: Column) -> Column:
            edge_min = F.least(
                F.get(smer_hashes, pos), F.get(smer_hashes, pos + last_offset)
            )
            return edge_min == F.least(
                *_get_at_offsets(smer_hashes, pos, range(last_offset + 1))
            )

        covering_offsets = [*range(0, last_offset, s), last_offset]
        positions = F.filter(
            F.sequence(F.lit(0), F.size(smer_hashes) - last_offset - 1),
            is_closed_syncmer,
        )
        return F.transform(
            positions,
            lambda pos: make_anchor(
                F.xxhash64(*_get_at_offsets(smer_hashes, pos, covering_offsets)), pos
            ),
        )

    def extract_anchors(symbols: Column) -> Column:
        length = F.size(symbols)
        smer_hashes = F.transform(
            F.sequence(F.lit(0), length - s),
            lambda pos: F.xxhash64(*_get_at_offsets(symbols, pos, range(s))),
        )
        fallback = F.array_repeat(
            make_anchor(F.xxhash64(symbols), F.lit(0)), F.least(length, F.lit(1))
        )
        syncmers = F.when(length >= k, bind_once(smer_hashes, select_syncmers))
        return bind_once(
            syncmers,
            lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(fallback),
        )

    return bind_once(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(symbol), 0),
        extract_anchors,
    )


def digest_anchors(anchors: Column) -> Column:
    """Hash all of a text's anchors and their positions into a 32-character hex digest."""
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), anchors)), 16, "0") for seed in (0, 1)
    )
    return F.lower(F.concat(*halves))


def anchor_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor hashes, ignoring positions; 1 if neither has anchors."""
    intersection = F.array_intersect(left["hash"], right["hash"])
    union = F.array_union(left["hash"], right["hash"])
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def align_anchors(left: Column, right: Column) -> Column:
    """Align two texts by finding the `shift` from `left` to `right` supported by the most shared anchors.

    The returned struct also holds the number of those `anchors`, and the positions in `left` of the
    `first` and the `last`. It is null if no anchor is shared, and ties go to the larger shift. If an
    anchor repeats within a text, only its first occurrence votes.
    """

    def get_first_occurrences(anchors: Column, side: int) -> Column:
        def deduplicate_by_hash(sorted_anchors: Column) -> Column:
            return F.filter(
                sorted_anchors,
                lambda a, i: ~a["hash"].eqNullSafe(
                    F.get(sorted_anchors, i - 1)["hash"]
                ),
            )

        return F.transform(
            bind_once(F.sort_array(anchors), deduplicate_by_hash),
            lambda a: F.struct(
                a["hash"].alias("hash"),
                F.lit(side).alias("side"),
                a["position"].alias("position"),
            ),
        )

    def collect_votes(merged: Column) -> Column:
        def make_vote(anchor: Column, index: Column) -> Column:
            next_anchor = F.get(merged, index + 1)
            position = anchor["position"]
            vote = F.struct(
                (next_anchor["position"] - position).alias("shift"),
                position.alias("position"),
            )
            return F.when(next_anchor["hash"] == anchor["hash"], vote)

        return F.sort_array(F.array_compact(F.transform(merged, make_vote)))

    return bind_once(
        bind_once(
            F.sort_array(
                F.concat(
                    get_first_occurrences(left, 0), get_first_occurrences(right, 1)
                )
            ),
            collect_votes,
        ),
        _longest_run,
    )


def _get_at_offsets(
    values: Column, start: Column, offsets: Iterable[int]
) -> list[Column]:
    return [F.get(values, start + offset if offset else start) for offset in offsets]


def _longest_run(votes: Column) -> Column:
    """Return the longest run of equal shifts in the sorted votes."""

    def select_longest(run_ends: Column) -> Column:
        def summarize_run(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(run_ends, index - 1) + 1, F.lit(0))
            return F.struct(
                (end - start + 1).alias("anchors"),
                F.get(votes, end)["shift"].alias("shift"),
                F.get(votes, start)["position"].alias("first"),
                F.get(votes, end)["position"].alias("last"),
            )

        return F.array_max(F.transform(run_ends, summarize_run))

    run_ends = F.transform(
        votes,
        lambda vote, i: F.when(
            ~vote["shift"].eqNullSafe(F.get(votes, i + 1)["shift"]), i
        ),
    )
    return bind_once(F.array_compact(run_ends), select_longest)
