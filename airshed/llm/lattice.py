"""Segmentation of words into pieces, as joins and higher-order functions.

A word's substrings are joined to the table of pieces, the matches are gathered as the edges of its lattice,
and a fold over the edges keeps the best path to every position (Viterbi).

For a unigram model the best path has the highest total score. The scores of a BPE model are merge priorities
and do not add up. There a step from one piece to the next is forbidden if merging the two by themselves would
not give just those two. Exactly one path is then left, and it is the one that merging the whole word gives.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    exists,
    explode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from airshed.llm.frames import let
from airshed.llm.piece_model import PieceModel


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add `ids` to a table with one row per non-empty `word`. Partitioned by word, it needs no shuffle."""
    table = model.table()
    details = [name for name in table.column_names if name != "piece"]
    # The size of a vocabulary was checked when its file was read.
    pieces = broadcast(words.sparkSession.createDataFrame(table))
    longest = max(map(len, model.pieces), default=1)

    start, end = col("start"), col("end")
    edges = (
        words.withColumn("end", explode(sequence(lit(1), length("word"))))
        .withColumn(
            "start", explode(sequence(greatest(end - longest, lit(0)), end - 1))
        )
        .withColumn("piece", substr("word", start + 1, end - start))
        .join(pieces, "piece", "left")
        .filter(col("id").isNotNull() | (end - start == 1))
    )
    lattices = edges.groupBy(*words.columns).agg(
        collect_list(struct(end, start, *details)).alias("edges")
    )

    def ids_of(in_order: Column) -> Column:
        last_edges = (
            _merge_order_viterbi(in_order)
            if model.merges
            else _score_viterbi(in_order, model.unknown_score)
        )
        return let(last_edges, lambda last: _backtrack(last, model))

    return lattices.select(
        *words.columns, let(sort_array("edges"), ids_of).alias("ids")
    )


def _score_viterbi(edges: Column, unknown_score: float) -> Column:
    """For each position, the last edge of the path to it with the highest score. Ties go to the longer edge."""

    def relax(best: Column, edge: Column) -> Column:
        def keep_better(total: Column) -> Column:
            step = struct(
                edge.end.alias("end"),
                edge.start.alias("start"),
                edge.id.alias("id"),
                total.alias("total"),
            )
            replaced = array_append(F.slice(best, 1, edge.end - 1), step)
            return when(get(best, edge.end - 1).total >= total, best).otherwise(
                replaced
            )

        so_far = coalesce(get(best, edge.start - 1).total, lit(0.0))
        return let(so_far + coalesce(edge.score, lit(unknown_score)), keep_better)

    return aggregate(
        edges,
        array().cast("array<struct<end: int, start: int, id: int, total: double>>"),
        relax,
    )


def _merge_order_viterbi(edges: Column) -> Column:
    """For each position, the last edge of the one path to it on which every step is allowed."""

    def fold(merges: Column) -> Column:
        def relax(best: Column, edge: Column) -> Column:
            # The single character comes last, so if no longer edge may end here, it must be the one.
            is_allowed = (
                (edge.start == 0)
                | (edge.end - edge.start == 1)
                | ~let(
                    best[edge.start - 1],
                    lambda left: _merges_across_boundary(left, edge, merges),
                )
            )
            return when(
                (size(best) < edge.end) & is_allowed, concat(best, array(edge))
            ).otherwise(best)

        return aggregate(edges, F.slice(edges, 1, 0), relax)

    return let(F.filter(edges, lambda edge: edge.end - edge.start > 1), fold)


def _merges_across_boundary(left: Column, right: Column, merges: Column) -> Column:
    """Whether, while two neighbouring pieces are being merged, the symbols that face each other merge first."""

    def fires(merge: Column) -> Column:
        before = 2 * (right.start - merge.start)
        after = 2 * (merge.end - right.start)
        left_arose = left.tail[before - 2]
        left_peak = left.tail[before - 1]
        right_arose = right.head[after - 2]
        right_peak = right.head[after - 1]
        spans_the_gap = (merge.end > right.start) & (merge.start < right.start)
        stays_inside = (merge.end <= right.end) & (merge.start >= left.start)
        # Among equal ranks the leftmost merge goes first.
        comes_first = (merge.rank < left_peak) & (merge.rank <= right_peak)
        left_went = greatest(left_arose, left_peak)
        right_went = greatest(right_arose, right_peak)
        they_meet = (left_arose <= right_went) & (right_arose < left_went)
        return spans_the_gap & stays_inside & comes_first & they_meet

    return exists(merges, fires)


def _backtrack(last_edges: Column, model: PieceModel) -> Column:
    """The ids along the best path, followed from the word's end. An unknown character becomes its bytes."""
    byte_ids = lit(np.array(model.byte_ids, np.int32))

    def byte_pieces(edge: Column) -> Column:
        hex_pairs = regexp_extract_all(
            F.hex(substr("word", edge.end, lit(1))), lit(".."), 0
        )
        return transform(
            hex_pairs, lambda pair: byte_ids[conv(pair, 16, 10).cast("int")]
        )

    def path(start: Column, ids: Column) -> Column:
        return struct(start.alias("start"), ids.alias("ids"))

    def extend(rest: Column, edge: Column) -> Column:
        ids = when(edge.id.isNull(), byte_pieces(edge)).otherwise(array(edge.id))
        return when(
            edge.end == rest.start, path(edge.start, concat(ids, rest.ids))
        ).otherwise(rest)

    return aggregate(
        reverse(last_edges), path(size(last_edges), array().cast("array<int>")), extend
    ).ids
