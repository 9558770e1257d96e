"""Similarity self-join that finds all string pairs within two edits, without a cross join.

If a string is split into three segments, two edits must leave one of them unchanged (Li, Deng,
Wang and Feng, "Pass-Join", VLDB 2011). Strings that share a segment form a block. The remainders
of a matching pair are still within two edits, so oversized blocks can be split recursively.
Pairwise comparison runs only within small blocks, with no false negatives.
"""

from functools import reduce

from pyspark.sql import DataFrame

from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.storage import materialise

MAX_EDITS = 2
MAX_BLOCK_SIZE = 256

_NUM_SEGMENTS = MAX_EDITS + 1
_BLOCK_KEY = ["scope", "block"]


def find_similar_pairs(
    strings: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Find pairs of strings that are one or two edits apart within each scope.

    ``strings`` must have distinct rows of ``scope`` and ``text``. Each pair is returned once,
    with columns ``scope``, ``shorter``, ``longer`` and ``edits``.
    """
    entries = _block_by_length(strings)
    final_blocks = []
    while True:
        oversized_blocks = materialise(
            aggregate(
                entries.filter(f"size >= {_NUM_SEGMENTS}"),
                _BLOCK_KEY,
                members="count(*)",
                two_sided="min(is_shorter) != max(is_shorter)",
            ).filter(f"members > {max_block_size}")
        )
        if oversized_blocks.isEmpty():
            return _compare_within_blocks(
                reduce(DataFrame.union, final_blocks, entries)
            )
        final_blocks.append(
            join_lookup(entries, oversized_blocks, _BLOCK_KEY, "left_anti")
        )
        to_split = join_lookup(
            entries, oversized_blocks.filter("two_sided"), _BLOCK_KEY, "left_semi"
        )
        entries = materialise(_split(to_split).distinct())


def _block_by_length(strings: DataFrame) -> DataFrame:
    """Emit each string once as the shorter side, and as the longer side per candidate length.

    ``rest`` is the unmatched remainder, and ``size`` is the length of the shorter side's remainder.
    """
    return (
        strings.selectExpr("*", f"explode(sequence(-1, {MAX_EDITS})) AS excess")
        .selectExpr("*", "length(text) - greatest(excess, 0) AS size")
        .filter("size >= 0")
        .selectExpr(
            "scope",
            "xxhash64(size) AS block",
            "excess < 0 AS is_shorter",
            "text",
            "text AS rest",
            "size",
        )
    )


def _split(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-block per candidate segment, and remove that segment.

    On the longer side the segment may be shifted. The shift is bounded by the edits allowed
    before the segment, and by the length difference that the edits after it can account for.
    """
    length_diff = "(length(rest) - size)"
    edits_after = f"({MAX_EDITS} - segment)"
    shifts = f"""sequence(greatest(-segment, {length_diff} - {edits_after}),
                          least(segment, {length_diff} + {edits_after}))"""
    return (
        entries.selectExpr("*", f"explode(sequence(0, {MAX_EDITS})) AS segment")
        .selectExpr("*", f"explode(IF(is_shorter, array(0), {shifts})) AS shift")
        .selectExpr(
            "*",
            f"int(segment * size div {_NUM_SEGMENTS}) + shift AS start",
            f"int((segment + 1) * size div {_NUM_SEGMENTS}) + shift AS stop",
        )
        .selectExpr(
            "scope",
            "xxhash64(block, segment, substr(rest, start + 1, stop - start)) AS block",
            "is_shorter",
            "text",
            "left(rest, start) || substr(rest, stop + 1) AS rest",
            "size - (stop - start) AS size",
        )
    )


def _compare_within_blocks(entries: DataFrame) -> DataFrame:
    shorter = entries.filter("is_shorter").selectExpr(*_BLOCK_KEY, "text AS shorter")
    longer = entries.filter("NOT is_shorter").selectExpr(*_BLOCK_KEY, "text AS longer")
    return (
        shorter.join(longer, _BLOCK_KEY)
        .filter("length(shorter) < length(longer) OR shorter < longer")
        .selectExpr(
            "* EXCEPT (block)", f"levenshtein(shorter, longer, {MAX_EDITS}) AS edits"
        )
        .filter("edits > 0")
        .distinct()
    )
