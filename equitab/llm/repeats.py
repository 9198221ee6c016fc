"""Where texts repeat: windows of a sequence grouped by content-defined anchors.

A window's anchor is its gram of lowest hash, so equal windows have equal anchors wherever they
stand. Neighbouring windows mostly share their anchor and form a run; a run and all of its windows
repeat an earlier one if the text they span, its context, is equal. Comparing runs by anchor and
context hash settles most windows with a few percent of the rows that single windows would need.
What is left are runs whose anchor also occurs in another context: some of their windows may
repeat, and they are compared more closely by the operators that use this module.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitab.llm.durable import durable
from equitab.llm.text import Bite, RangeHash, bites, group_starts, mix, spread

_PLACE_BITS = np.uint64(31)
_ANCHOR_ZEROS = np.uint64(24)  # low bits of an anchor's hash that are 0, so that less has to be moved


@dataclass(frozen=True)
class Runs:
    """Neighbouring windows with a common anchor: first window, number of windows, hashes."""

    start: np.ndarray
    n: np.ndarray
    anchor: np.ndarray
    context: np.ndarray


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= span:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = span - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs_of(values: np.ndarray, offsets: np.ndarray, width: int, gram: int) -> Runs:
    """The runs of all windows of ``width`` values that lie within a document."""
    lengths = np.diff(offsets)
    full = lengths >= width
    starts = spread(offsets[:-1][full], lengths[full] - width + 1)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.astype(np.uint64), none.astype(np.uint64))
    hashes = RangeHash(values)
    grams = hashes.windows(gram)
    place = np.arange(len(grams), dtype=np.uint64)
    lowest = _sliding_minimum(grams >> _PLACE_BITS << _PLACE_BITS | place, width - gram + 1)
    anchor = (lowest[starts] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(group_starts(anchor))
    n = np.diff(first, append=len(anchor))
    start = starts[first]
    context = hashes.of(start, start + n - 1 + width) ^ mix(n.astype(np.uint64))
    # Anchors only bring runs together. Two that share a hash cost a closer look, as two contexts of one anchor do.
    return Runs(start, n, grams[anchor[first]] >> _ANCHOR_ZEROS << _ANCHOR_ZEROS, context)

REPEATED, UNSETTLED, WIDE = 1, 2, 3
_SAMPLED_DOCUMENTS = 20_000
_WIDE_CONTEXTS = 100
RUN_SCHEMA = "key long, context long, doc_id long, start int, n int, state int, source_start int"
FOUND_SCHEMA = "doc_id long, start int, n int, source_doc long, source_start int, anchor long, kind int"
Sequence = Callable[[Bite], tuple[np.ndarray, np.ndarray]]


def record_batch(columns: dict[str, np.ndarray], ddl: str) -> pa.RecordBatch:
    types = {"long": (pa.int64(), np.int64), "int": (pa.int32(), np.int32)}
    fields = [f.split() for f in ddl.split(", ")]
    return pa.record_batch([pa.array(columns[name].astype(types[kind][1], copy=False), types[kind][0]) for name, kind in fields],
                           names=[name for name, _ in fields])


def combine_rows(key: np.ndarray, context: np.ndarray, doc: np.ndarray, start: np.ndarray, n: np.ndarray,
                 wide: np.ndarray, place: np.ndarray | None = None) -> pa.RecordBatch | tuple[np.ndarray, pa.RecordBatch]:
    """Settle what repeats within these rows, so that a common context leaves a task only once.

    Rows that repeat an earlier one carry their source and a key of their own, which spreads them.
    Rows of anchors with very many contexts are keyed by anchor and context. ``place`` is a further
    column to return in the order of the rows.
    """
    order = np.lexsort((start, doc, context, key))
    key, context, doc, start, n = (x[order] for x in (key, context, doc, start, n))
    first = np.maximum.accumulate(np.where(group_starts(key, context), np.arange(len(key)), 0))
    repeated = (doc != doc[first]) | (start != start[first])
    at = np.minimum(np.searchsorted(wide, key), max(0, len(wide) - 1))
    is_wide = wide[at] == key if len(wide) else np.zeros(len(key), bool)
    own = mix(doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64))
    rows = record_batch({
        "key": np.where(repeated, own, np.where(is_wide, mix(key ^ context), key)).view(np.int64),
        "context": np.where(repeated, doc[first], context.view(np.int64)), "doc_id": doc, "start": start, "n": n,
        "state": np.where(repeated, REPEATED, np.where(is_wide, WIDE, 0)),
        "source_start": np.where(repeated, start[first], 0)}, RUN_SCHEMA)
    return rows if place is None else (place[order], rows)


def map_runs(documents: DataFrame, sequence: Sequence, width: int, gram: int, wide: np.ndarray) -> DataFrame:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            parts = []
            for bite in bites(batch.column(1)):
                values, offsets = sequence(bite)
                found = runs_of(values, offsets, width, gram)
                row = np.searchsorted(offsets, found.start, "right") - 1
                parts.append((found.anchor, found.context, ids[bite.first_row + row], found.start - offsets[row], found.n))
            if parts:
                yield combine_rows(*map(np.concatenate, zip(*parts)), wide)

    return documents.mapInArrow(runs, RUN_SCHEMA)


def _wide_anchors(documents: DataFrame, sequence: Sequence, width: int, gram: int) -> np.ndarray:
    """Anchors that stand in many contexts in a sample of documents.

    They only decide how rows are spread over tasks, never a result. The sample has about 20,000
    documents, and an anchor needs 100 contexts, so the list is short for any table.
    """
    share = min(1.0, _SAMPLED_DOCUMENTS / max(1, documents.count()))
    runs = map_runs(documents.sample(share, seed=5), sequence, width, gram, np.zeros(0, np.uint64))
    rows = (runs.where("state = 0").groupBy("key").agg(F.countDistinct("context").alias("contexts"))
            .where(F.col("contexts") >= _WIDE_CONTEXTS).select("key").collect())
    return np.sort(np.array([r["key"] for r in rows], np.int64).view(np.uint64))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare rows sorted by key, context and place, of which equal keys stand in one partition.

    Between batches only the first row of the last key's first context and of its last context are
    kept, so a key may have any number of rows.
    """
    names = ["key", "context", "doc_id", "start", "n", "state", "source_start"]
    kept = None
    for batch in batches:
        x = {name: batch.column(i).to_numpy(zero_copy_only=False) for i, name in enumerate(names)}
        x["told"] = np.zeros(batch.num_rows, bool)
        if kept is not None:
            x = {name: np.concatenate([kept[name], x[name]]) for name in x}
        if not len(x["key"]):
            continue
        place = np.arange(len(x["key"]))
        new_key, new_context = group_starts(x["key"]), group_starts(x["key"], x["context"])
        first = np.maximum.accumulate(np.where(new_context, place, 0))
        later = (x["doc_id"] != x["doc_id"][first]) | (x["start"] != x["start"][first])
        group = np.cumsum(new_key) - 1
        several = np.bincount(group, weights=new_context)[group] > 1
        settled = x["state"] == REPEATED
        unsettled = ~later & ~settled & (several | (x["state"] == WIDE))
        told = np.flatnonzero((settled | later | unsettled) & ~x["told"])
        source = first[told]
        yield record_batch({
            "doc_id": x["doc_id"][told], "start": x["start"][told], "n": x["n"][told],
            "source_doc": np.where(settled[told], x["context"][told], x["doc_id"][source]),
            "source_start": np.where(settled[told], x["source_start"][told], x["start"][source]),
            "anchor": x["key"][told], "kind": np.where(unsettled[told], np.maximum(UNSETTLED, x["state"][told]), REPEATED)}, FOUND_SCHEMA)
        begin = np.flatnonzero(new_key)[-1]
        x["told"][begin] |= unsettled[begin] | settled[begin]
        keep = np.unique([begin, first[-1]])
        x["told"][keep[1:]] = True
        kept = {name: values[keep] for name, values in x.items()}


def settle(rows: DataFrame) -> DataFrame:
    """Which runs repeat an earlier one (with their source), and which are unsettled.

    ``anchor`` groups the unsettled runs that may share windows; wide ones have no such group.
    """
    order = ["key", "context", "doc_id", "start"]
    return rows.repartition("key").sortWithinPartitions(*order).mapInArrow(_settle, FOUND_SCHEMA)


def find_runs(documents: DataFrame, sequence: Sequence, width: int, gram: int, *columns: str) -> DataFrame:
    """Repeated and unsettled runs of a table with ``doc_id`` and ``text``, computed once; only ``columns`` if given are stored."""
    wide = _wide_anchors(documents, sequence, width, gram)
    return durable(settle(map_runs(documents, sequence, width, gram, wide)).select(*columns or ["*"]))


def per_document(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows gathered in one array column ``found`` for each document, whose text bounds their number."""
    return rows.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("found"))


def ranges_of(found: pa.Array, rows: slice, *fields: str) -> tuple[np.ndarray, ...]:
    """For some documents of a batch: the document's row and the fields of each of its array items."""
    part = found.slice(rows.start, rows.stop - rows.start)
    counts = np.nan_to_num(pc.list_value_length(part).to_numpy(zero_copy_only=False)).astype(np.int64)
    items = pc.list_flatten(part)
    return np.repeat(np.arange(len(part)), counts), *(
        pc.struct_field(items, f).to_numpy(zero_copy_only=False).astype(np.int64) for f in fields)


def join_found(documents: DataFrame, found: DataFrame) -> DataFrame:
    """All documents with their ``found`` array, or null.

    Reading the keyed documents by the same filter as before lets Spark use their shuffle twice.
    """
    unkeyed = documents.where("doc_id is null").withColumn("found", F.lit(None).cast(found.schema["found"].dataType))
    return documents.where("doc_id is not null").join(found, "doc_id", "left").union(unkeyed)
