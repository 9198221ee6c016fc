"""Byte strings repeated across documents, found in sorted suffixes.

Suffixes are dealt to tasks by content, so suffixes that can agree in their first ``width`` bytes
meet: runs of windows whose whole context is equal are combined first (see ``repeats``), and the
suffixes of the others are sorted. The sort is deep-shallow: a multikey quicksort orders them by
their first bytes, eight at a time; groups that still agree then are ordered as a blind trie, where
each suffix is placed by the point at which it branches off from the first of its group, and only
suffixes that branch off together are compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.llm.repeats import (FOUND_SCHEMA, REPEATED, RUN_SCHEMA, UNSETTLED, WIDE, combine_rows, find_runs, join_found,
                                 per_document, ranges_of, record_batch)
from equitab.llm.text import BYTE_VALUE, Bite, bites, covered, group_starts, spread
from equitab.sources.tables import read_table

WIDTH, GRAM = 100, 32
SHALLOW_BYTES = 32
LARGEST_GROUP = 5_000  # runs of one anchor that are sorted together; the windows of larger groups are dealt out singly


def sort_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by group and by their first ``width`` bytes.

    ``data`` holds at least ``width`` bytes from every start. Returns the order and, along it, a
    number for each class of suffixes that are equal in these bytes.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    word = np.zeros(len(data), np.uint64)  # the eight bytes from each position on, first byte highest
    for i in range(8):
        word = word << np.uint64(8) | padded[i:i + len(data)]
    n_words = -(-width // 8)
    mask = np.uint64((1 << 64) - (1 << 8 * (8 * n_words - width)))

    def word_at(positions: np.ndarray, k: np.ndarray | int) -> np.ndarray:
        found = word[positions + 8 * k]
        return np.where(np.asarray(k) == n_words - 1, found & mask, found)

    order = np.argsort(group, kind="stable")
    label = np.cumsum(group_starts(group[order])) - 1 if len(order) else order

    def regroup(some: np.ndarray, *keys: np.ndarray) -> np.ndarray:
        """Sort the places ``some`` within their labels by ``keys`` and number the labels anew."""
        nonlocal label
        by = np.lexsort((*reversed(keys), label[some]))
        order[some] = order[some][by]
        new = np.zeros(len(order), bool)
        new[some] = group_starts(label[some], *(k[by] for k in keys))
        new |= group_starts(label)
        label = np.cumsum(new) - 1
        return by

    def open_places(done: np.ndarray) -> np.ndarray:
        return np.flatnonzero((np.bincount(label)[label] > 1) & ~done)

    done = np.zeros(len(order), bool)
    shallow = min(SHALLOW_BYTES // 8, n_words)
    for k in range(shallow):
        some = open_places(done)
        if not len(some):
            break
        regroup(some, word_at(starts[order[some]], k))
    while shallow < n_words and len(some := open_places(done)):
        first = np.flatnonzero(group_starts(label[some]))
        leader = starts[order[some[first]]][np.cumsum(group_starts(label[some])) - 1]
        branch, value, side = np.zeros(len(some), np.int64), np.zeros(len(some), np.uint64), np.zeros(len(some), np.int8)
        same = np.arange(len(some))
        for k in range(shallow, n_words):
            own, other = word_at(starts[order[some[same]]], k), word_at(leader[same], k)
            differs = own != other
            at = same[differs]
            side[at] = np.where(own[differs] < other[differs], -1, 1)
            branch[at], value[at] = -side[at].astype(np.int64) * k, own[differs]
            same = same[~differs]
        # Before the leader the earliest branch comes first, after it the latest.
        branch = np.where(side < 0, branch, np.where(side > 0, n_words + branch, 0))
        by = regroup(some, side, branch, value)
        done[some] = side[by] == 0
    return order, label


def _segments(documents: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """The bytes of unsettled runs, keyed by anchor, or window by window where an anchor has too many."""
    crowded = runs.where(F.col("kind") == UNSETTLED).groupBy("anchor").count().where(F.col("count") > LARGEST_GROUP)
    marked = runs.join(crowded.select("anchor", F.lit(True).alias("crowded")), "anchor", "left").select(
        "doc_id", "start", "n", "anchor", (F.coalesce("crowded", F.lit(False)) | (F.col("kind") == WIDE)).cast("int").alias("single"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for bite in bites(batch.column(1)):
                row, start, n, anchor, single = ranges_of(
                    batch.column(2), slice(bite.first_row, bite.first_row + bite.n_docs), "start", "n", "anchor", "single")
                first = bite.offsets[row] + start
                inside = first + n - 1 + width <= bite.offsets[row + 1]
                whole = inside & (single == 0)
                zero = np.zeros(whole.sum(), np.int64)
                yield _with_bytes(bite, width, first[whole], record_batch({
                    "key": anchor[whole], "context": zero, "doc_id": ids[bite.first_row + row[whole]], "start": start[whole],
                    "n": n[whole], "state": zero, "source_start": zero}, RUN_SCHEMA))
                alone = inside & (single == 1)
                first, row = spread(first[alone], n[alone]), np.repeat(row[alone], n[alone])
                hashes = bite.byte_hash
                rows = combine_rows(hashes.of(first, first + width), hashes.of(first, first + width // 2),
                                    ids[bite.first_row + row], first - bite.offsets[row], np.ones(len(first), np.int64),
                                    np.zeros(0, np.uint64), first)
                yield _with_bytes(bite, width, *rows)

    return documents.join(per_document(marked, "start", "n", "anchor", "single"), "doc_id").mapInArrow(
        cut, RUN_SCHEMA + ", segment binary")


def _with_bytes(bite: Bite, width: int, first: np.ndarray, rows: pa.RecordBatch) -> pa.RecordBatch:
    lengths = np.where(rows.column(5).to_numpy() == REPEATED, 0, rows.column(4).to_numpy() - 1 + width)
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    segments = pa.Array.from_buffers(pa.binary(), len(lengths), [
        None, pa.py_buffer(ends.tobytes()), pa.py_buffer(bite.data[spread(first, lengths)].tobytes())])
    return pa.record_batch([*rows.columns, segments], names=[*rows.schema.names, "segment"])


def _compare(width: int, rows_at_once: int = 20_000):
    """Sort the suffixes of rows that come in order of key, document and start."""

    def compare(rows: pa.Table, n_old: int) -> tuple[pa.RecordBatch, pa.Table]:
        key, context, doc, start, n, state, source = (rows.column(i).to_numpy() for i in range(7))
        settled = state == REPEATED
        n_windows = np.where(settled, 0, n)
        row = np.repeat(np.arange(len(key)), n_windows)
        offset = spread(np.zeros(len(key), np.int64), n_windows)
        bite = next(bites_of_binary(rows.column(7)))
        order, label = sort_suffixes(bite.data, bite.offsets[row] + offset, key[row], width)
        first = np.minimum.reduceat(order, np.flatnonzero(group_starts(label)))[label] if len(order) else order
        earliest = np.empty(len(order), np.int64)
        earliest[order] = first
        place = start[row] + offset
        repeated = (doc[row] != doc[row[earliest]]) | (place != place[earliest])
        told = np.flatnonzero(repeated & (row >= n_old))
        # Neighbouring windows that repeat neighbouring ones are told as one run.
        row_, place_, from_doc, from_place = row[told], place[told], doc[row[earliest[told]]], place[earliest[told]]
        new = group_starts(row_, place_ - np.arange(len(told)), from_doc, from_place - place_) if len(told) else np.zeros(0, bool)
        at = np.flatnonzero(new)
        passed = np.flatnonzero(settled[n_old:]) + n_old
        both = lambda a, b: np.concatenate([a, b])
        found = record_batch({
            "doc_id": both(doc[row_[at]], doc[passed]), "start": both(place_[at], start[passed]),
            "n": both(np.diff(at, append=len(told)), n[passed]), "source_doc": both(from_doc[at], context[passed]),
            "source_start": both(from_place[at], source[passed]), "anchor": np.zeros(len(at) + len(passed)),
            "kind": np.full(len(at) + len(passed), REPEATED)}, FOUND_SCHEMA)
        # The last key may go on: its rows that hold a first occurrence stay for comparison.
        holds_first = np.bincount(row[~repeated], minlength=len(key)) > 0
        return found, rows.filter(pa.array((key == key[-1]) & holds_first))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old = None
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                rows = pa.Table.from_batches([batch.slice(at, rows_at_once)])
                found, old = compare(pa.concat_tables([old, rows]).combine_chunks() if old else rows, old.num_rows if old else 0)
                yield found

    return run


def bites_of_binary(column: pa.ChunkedArray) -> Iterator[Bite]:
    """All values of a binary column as one bite."""
    values = column.combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    yield Bite(0, data, offsets - offsets[0])


def remove_repeated_strings(documents: DataFrame, width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """Cut every byte that lies in a string of ``width`` bytes which also starts earlier in the table.

    Earlier means under a smaller ``doc_id``, or before in the same document. Strings are judged on
    the texts as given and never cross documents. Returns ``doc_id``, ``n_bytes``, ``spans`` (start and
    end of each maximal cut) and ``kept``, the bytes that stay. A null text is empty. Rows that repeat
    a whole row get the same result and are no copies of each other; a null ``doc_id`` is left
    untouched; other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    keyed = texts.where("doc_id is not null")
    place = ["doc_id", "start", "n"]  # where a string starts first makes no difference to what is cut
    runs = find_runs(keyed, lambda bite: (BYTE_VALUE[bite.data], bite.offsets), width, gram, *place, "anchor", "kind")
    segments = _segments(keyed, runs.where(F.col("kind") != REPEATED), width)
    sorted_rows = segments.repartition("key").sortWithinPartitions("key", "doc_id", "start")
    compared = sorted_rows.mapInArrow(_compare(width), FOUND_SCHEMA)
    found = per_document(runs.where(F.col("kind") == REPEATED).select(place).union(compared.select(place)), "start", "n")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bite in bites(batch.column(1)):
                here = slice(bite.first_row, bite.first_row + bite.n_docs)
                row, start, n = ranges_of(batch.column(2), here, "start", "n")
                begin = bite.offsets[row] + start
                gone = covered(len(bite.data), np.minimum(begin, bite.offsets[row + 1]),
                               np.minimum(begin + n - 1 + width, bite.offsets[row + 1]))
                kept, ends = bite.data[~gone], np.concatenate([[0], np.cumsum(~gone)])[bite.offsets]
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                closes = gone.copy()
                closes[:-1] &= ~gone[1:]
                edges = bite.offsets[(bite.offsets > 0) & (bite.offsets < len(gone))]
                opens[edges] = gone[edges]
                closes[edges - 1] = gone[edges - 1]
                opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
                of = np.searchsorted(bite.offsets, opens, "right") - 1
                spans = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(opens, bite.offsets), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(opens - bite.offsets[of]), pa.array(closes - bite.offsets[of])], names=["start", "end"]))
                yield pa.record_batch([batch.column(0)[here], pa.array(np.diff(bite.offsets)), spans,
                                       pa.array([kept[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                                      names=["doc_id", "n_bytes", "spans", "kept"])

    return join_found(texts, found).mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def remove_strings_from_documents(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and spans removed from every document, and a digest of the bytes that stay."""
    result = remove_repeated_strings(read_table(spark, root, "documents"))
    return result.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                         F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
