"""Passages repeated across documents, as factors of a relative Lempel-Ziv parse.

The corpus itself is the reference: its text is indexed in blocks, one for each content-defined
anchor and context (see ``repeats``), spread over the cluster. Every document is parsed against all
blocks. Where its text equals a block that starts earlier, the match grows for as long as the same
earlier text goes on, and becomes a factor: document, start, length, and where it was copied from.
Windows that lie across the end of a factor are looked up one by one, since they may repeat text
that neither factor shows. A factor counts if it holds at least one whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.llm.repeats import (REPEATED, RUN_SCHEMA, Sequence, combine_rows, find_runs, join_found,
                                 per_document, ranges_of, settle)
from equitab.llm.text import Bite, RangeHash, bites, covered, group_starts, spread
from equitab.sources.tables import read_table

WINDOW, GRAM = 20, 8
FACTOR = pa.struct([(name, pa.int64()) for name in ("start", "length", "source_doc", "source_start")])


def _words(bite: Bite) -> tuple[np.ndarray, np.ndarray]:
    return bite.word_hashes, bite.word_offsets


def _boundary_windows(documents: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Single windows of the unsettled runs, keyed by their own hash."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(zero_copy_only=False), []
            for bite in bites(batch.column(1)):
                row, start, n = ranges_of(batch.column(2), slice(bite.first_row, bite.first_row + bite.n_docs), "start", "n")
                first = spread(bite.word_offsets[row] + start, n)
                row = np.repeat(row, n)
                inside = first + window <= bite.word_offsets[row + 1]
                first, row = first[inside], row[inside]
                hashes = RangeHash(bite.word_hashes)
                parts.append((hashes.of(first, first + window), hashes.of(first, first + window // 2),
                              ids[bite.first_row + row], first - bite.word_offsets[row], np.ones(len(first), np.int64)))
            if parts:
                yield combine_rows(*map(np.concatenate, zip(*parts)), np.zeros(0, np.uint64))

    return documents.join(per_document(runs, "start", "n"), "doc_id").mapInArrow(windows, RUN_SCHEMA)


def factorize(start: np.ndarray, n: np.ndarray, source_doc: np.ndarray, source_start: np.ndarray,
              window: int) -> tuple[np.ndarray, ...]:
    """Join repeated runs of one document, in order, while they copy the same earlier text."""
    order = np.lexsort((n, start))
    start, n, source_doc, source_start = (x[order] for x in (start, n, source_doc, source_start))
    new = group_starts(source_doc, source_start - start)
    new[1:] |= start[1:] > start[:-1] + n[:-1]
    first = np.flatnonzero(new)
    end = np.maximum.reduceat(start + n, first) if len(first) else first
    return start[first], end - start[first] + window - 1, source_doc[first], source_start[first]


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Cut every word that lies in a window of words which also starts earlier in the table.

    Earlier means under a smaller ``doc_id``, or before in the same document. Windows are judged on
    the texts as given. Returns all columns, with ``text`` cut (texts without repeats stay as they
    are), and ``repeats``: a struct of ``n_words``, ``n_removed`` and ``factors``. Null texts stay null
    and have no words. Rows that repeat a whole row get the same result and are no copies of each
    other; a null ``doc_id`` is left untouched.
    """
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    runs = find_runs(texts, _words, window, gram)
    checked = settle(_boundary_windows(texts, runs.where(F.col("kind") != REPEATED), window))
    found = per_document(runs.where(F.col("kind") == REPEATED).union(checked.where(F.col("kind") == REPEATED)),
                         "start", "n", "source_doc", "source_start")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for bite in bites(texts):
                here = slice(bite.first_row, bite.first_row + bite.n_docs)
                row, *fields = ranges_of(batch.column("found"), here, "start", "n", "source_doc", "source_start")
                begin = np.searchsorted(row, np.arange(bite.n_docs + 1))
                counts, word_starts = np.diff(bite.word_offsets), bite.words[0]
                cuts, removed, factors = [], np.zeros(bite.n_docs, np.int64), []
                for i in range(bite.n_docs):
                    text = texts[bite.first_row + i]
                    factors.append([])
                    if begin[i] < begin[i + 1] and text.is_valid:
                        parse = factorize(*(f[begin[i]:begin[i + 1]] for f in fields), window)
                        gone = covered(counts[i], np.minimum(parse[0], counts[i]), np.minimum(parse[0] + parse[1], counts[i]))
                        removed[i] = gone.sum()
                        factors[-1] = [dict(zip(FACTOR.names, f)) for f in zip(*(p.tolist() for p in parse))]
                        # A cut takes the white space after each word that goes.
                        edges = np.append(word_starts[bite.word_offsets[i]:bite.word_offsets[i + 1]], bite.offsets[i + 1])
                        change = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
                        kept = [bite.data[bite.offsets[i]:edges[0]]] + [
                            bite.data[edges[a]:edges[b]] for a, b in zip(change[::2], change[1::2])]
                        cuts.append(np.concatenate(kept).tobytes().decode())
                    else:
                        cuts.append(text.as_py())
                repeats = pa.StructArray.from_arrays(
                    [pa.array(counts, pa.int64()), pa.array(removed), pa.array(factors, pa.list_(FACTOR))],
                    names=["n_words", "n_removed", "factors"])
                yield pa.record_batch([batch.column("doc_id")[here], pa.array(cuts, pa.string()), batch.column("rest")[here], repeats],
                                      names=["doc_id", "text", "rest", "repeats"])

    others = [c for c in documents.columns if c not in ("doc_id", "text", "repeats")]
    plain = documents.select("doc_id", "text", *(F.col(c).alias(f"c{i}") for i, c in enumerate(others)))
    rest = F.struct(F.lit(True).alias("row"), *(f"c{i}" for i in range(len(others))))
    joined = join_found(plain, found).select("doc_id", "text", rest.alias("rest"), "found")
    kinds = joined.schema["rest"].dataType.simpleString()
    result = joined.mapInArrow(cut, f"doc_id long, text string, rest {kinds}, repeats struct<n_words:long,n_removed:long,"
                                    "factors:array<struct<start:long,length:long,source_doc:long,source_start:long>>>")
    columns = {c: F.col(f"rest.c{i}").alias(c) for i, c in enumerate(others)}
    return result.select(*(columns.get(c, F.col(c)) for c in documents.columns if c != "repeats"), "repeats")


def remove_repeats_from_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document, and a digest of the words that stay."""
    result = remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return result.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
