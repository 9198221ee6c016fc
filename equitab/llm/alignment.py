"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

A byte-level vocabulary (A) and a sentence-piece vocabulary (B) both cut a space and the text into tokens.
The ends of both token sequences are merged; where they meet, a group ends. The merge is divided by
binary searches on its diagonals into pieces of equal work that need nothing from each other; what a piece
border separates is joined again afterwards. Pairs of tokens that end together are counted over the whole
corpus. One of two such tokens is a suffix of the other, so there are no more distinct pairs than the
vocabularies have bytes, however large the corpus is.

Neither tokenizer joins a space to what stands before it, so each space with the word behind it is encoded
once and remembered.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.llm.text import Bite, bites, group_starts, spread
from equitab.llm.word_values import WordValues, kept_values
from equitab.sources.tables import read_table

PIECE_WORK = 1 << 16  # ends of both sequences that one piece of the merge takes
_B_FIRST = 1 << 16  # ids of B are kept above those of A
#: White space beyond ASCII.
WIDE_SPACES = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_BROKEN = -1  # stands for a part whose tokens do not give back its bytes
_LINE = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class SpacedBite(Bite):
    """Documents in parts that start with a space after something else than white space."""

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        data = self.data
        white = self.breaks[data]
        wide = np.flatnonzero(np.isin(data, (0xC2, 0xE1, 0xE2, 0xE3)))  # the first bytes of other white space
        for sign in WIDE_SPACES:
            code = sign.encode()
            at = wide[wide + len(code) <= len(data)]
            white[at[np.all([data[at + i] == c for i, c in enumerate(code)], 0)] + len(code) - 1] = True
        starts = data == 0x20
        starts[1:] &= ~white[:-1]
        starts[self.offsets[:-1][np.diff(self.offsets) > 0]] = True
        first = np.flatnonzero(starts)
        return first, np.append(first[1:], len(data))


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: itself if it can be printed, else the next free one."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        letters = byte_letters()
        special = self._a.get_added_tokens_decoder()
        names = map(self._a.id_to_token, range(self._a.get_vocab_size()))
        self._a_bytes = [t.encode() if i in special else bytes(letters[c] for c in t) for i, t in enumerate(names)]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        self.a_sizes = np.array([len(t) for t in self._a_bytes])
        self.b_sizes = np.array([len(t) for t in self._b_bytes])

    def encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of A, then those of B, for parts that begin with a space."""
        ids: list[int] = []
        counts = np.zeros(len(parts), np.int64)
        coded = zip(parts, self._a.encode_batch(parts, add_special_tokens=False), self._b.encode([p[1:] for p in parts], num_threads=1))
        for i, (part, a, b) in enumerate(coded):
            whole, a, before = part.encode(), a.ids, len(ids)
            b = b or self._b.encode("\n")[:-1]  # an empty text gets no space before it
            if b"".join([self._a_bytes[t] for t in a]) == whole == b"".join([self._b_bytes[t] for t in b]):
                ids += a
                ids += [t + _B_FIRST for t in b]
            else:
                ids.append(_BROKEN)
            counts[i] = len(ids) - before
        return np.array(ids, np.int32), counts


@lru_cache(1)
def tokenizer_pair(a_path: str, b_path: str) -> TokenizerPair:
    return TokenizerPair(a_path, b_path)


def divide_merge(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of the merge of two ascending sequences begin in each; of equal values, that of ``a`` comes first.

    A piece takes ``work`` values. Diagonal d holds all ways to take d values from both; a binary search on
    it finds the one way that the merge passes, for all diagonals at once.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        later = np.zeros(len(diagonal), bool)
        later[open_] = a[middle[open_]] <= b[(diagonal - middle - 1)[open_]]
        low, high = np.where(open_ & later, middle + 1, low), np.where(open_ & ~later, middle, high)
    return low, diagonal - low


def shared_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """The places in two strictly ascending sequences of the values that both hold."""
    from_a, from_b = divide_merge(a, b, work)
    found = []
    for a0, a1, b0, b1 in zip(from_a, from_a[1:], from_b, from_b[1:]):
        merged = np.concatenate([a[a0:a1], b[b0:b1]])
        order = np.argsort(merged, kind="stable")
        twice = np.flatnonzero(merged[order][1:] == merged[order][:-1])
        found.append((a0 + order[twice], b0 + order[twice + 1] - (a1 - a0)))
        if a1 > a0 and b1 < len(b) and a[a1 - 1] == b[b1]:  # one end on each side of the border
            found.append((np.array([a1 - 1]), np.array([b1])))
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *(x for x, _ in found)]), np.concatenate([empty, *(y for _, y in found)])


class Aligned:
    """The tokens of a bite's documents and the groups they form. Documents that do not come back whole have none."""

    def __init__(self, bite: Bite, values: WordValues, pair: TokenizerPair):
        ids, counts = values.of(SpacedBite(bite.first_row, bite.data, bite.offsets))
        doc = np.repeat(np.arange(bite.n_docs), counts)
        broken = np.zeros(bite.n_docs, bool)
        broken[doc[ids == _BROKEN]] = True
        use = ~broken[doc]
        ids, doc = ids[use], doc[use]
        in_b = ids >= _B_FIRST
        self.a, self.b, self.n_docs = ids[~in_b], ids[in_b] - _B_FIRST, bite.n_docs
        self.a_doc, self.b_doc = doc[~in_b], doc[in_b]
        self.a_last, self.b_last = shared_ends(np.cumsum(pair.a_sizes[self.a]), np.cumsum(pair.b_sizes[self.b]))

    @property
    def links(self) -> np.ndarray:
        """The pairs of tokens that end together, as one number each."""
        return self.a[self.a_last].astype(np.int64) << 16 | self.b[self.b_last]

    def per_document(self, doc: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(doc, weights, self.n_docs).astype(np.int64)

    def group_texts(self) -> pa.Array:
        """``a1,a2|b1;a3|b2,b3`` for each document: the ids of A, then those of B, group by group."""
        digits, starts, sizes = _decimals()
        a_size, b_size = np.diff(self.a_last, prepend=-1), np.diff(self.b_last, prepend=-1)
        a_group, b_group = np.repeat(np.arange(len(a_size)), a_size), np.repeat(np.arange(len(b_size)), b_size)
        a_place = np.arange(len(self.a)) + np.concatenate([[0], np.cumsum(b_size)])[a_group]
        b_place = np.arange(len(self.b)) + np.cumsum(a_size)[b_group]
        token = np.zeros(len(self.a) + len(self.b), np.int64)
        token[a_place], token[b_place] = self.a, self.b
        sign = np.full(len(token), ord(","), np.uint8)
        sign[a_place[self.a_last]], sign[b_place[self.b_last]] = ord("|"), ord(";")
        size = sizes[token] + 1
        ends = np.cumsum(size)
        text = digits[spread(starts[token], size)]
        text[ends - 1] = sign
        last = np.concatenate([[0], ends])[np.cumsum(self.per_document(self.a_doc) + self.per_document(self.b_doc))]
        keep = np.ones(len(text), bool)
        keep[np.unique(last[last > 0]) - 1] = False  # no sign after the last group of a document
        offsets = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], last])]
        return pa.Array.from_buffers(pa.large_string(), self.n_docs, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text[keep])])


@lru_cache(1)
def _decimals() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digits of all ids with room for a sign after each, where each begins, and how many digits it has."""
    texts = [str(i) for i in range(1 << 16)]
    sizes = np.array([len(t) for t in texts])
    return np.frombuffer(" ".join([*texts, ""]).encode(), np.uint8), np.cumsum(sizes + 1) - sizes - 1, sizes


def _aligned(batches: Iterator[pa.RecordBatch], a_path: str, b_path: str) -> Iterator[tuple[pa.Array, Aligned]]:
    pair = tokenizer_pair(a_path, b_path)
    values = kept_values("alignment", (a_path, b_path), lambda: pair.encode)
    for batch in batches:
        text = pc.fill_null(batch.column(1), "").cast(pa.large_string())
        spaced = pc.if_else(pc.equal(text, ""), text, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), text, pa.scalar("", pa.large_string())))
        for bite in bites(spaced):
            yield batch.column(0).slice(bite.first_row, bite.n_docs), Aligned(bite, values, pair)


def add_counts(keys: np.ndarray, counts: np.ndarray, more: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their counts after ``more`` keys are counted in as well."""
    weights = np.ones(len(more), np.int64) if weights is None else weights
    both = np.concatenate([keys, more])
    order = np.argsort(both, kind="stable")
    first = np.flatnonzero(group_starts(both[order])) if len(both) else np.zeros(0, np.int64)
    total = np.add.reduceat(np.concatenate([counts, weights])[order], first) if len(first) else counts[:0]
    return both[order][first], total


def count_links(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How often each pair of tokens ends together over all documents: ``link`` (id of A times 65536 plus id of B), ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, aligned in _aligned(batches, a_path, b_path):
            new, sizes = np.unique(aligned.links, return_counts=True)
            keys, counts = add_counts(keys, counts, new, sizes)
        yield pa.record_batch([pa.array(keys), pa.array(counts)], names=["link", "n"])

    found = documents.select("doc_id", "text").mapInArrow(count, "link long, n long")
    return found.groupBy("link").agg(F.sum("n").alias("n"))


def align_tokens(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """The groups of tokens that cover the same bytes, for every document.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and links, ``n_best`` (links that the
    corpus holds at least as often as any other of their B token), ``count_sum`` (the corpus counts of all
    links) and ``groups``. A null or empty text, and one that either tokenizer does not give back byte for
    byte, has zeros and an empty ``groups``. Repeated rows each give a row and count each time; other columns
    are ignored.
    """
    table = count_links(documents, a_path, b_path).toArrow().sort_by("link")  # bounded by the vocabularies
    shared = documents.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("link", "n")))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = shared.value
        most = np.zeros(1 << 16, np.int64)
        np.maximum.at(most, links & 0xFFFF, counts)
        best = counts == most[links & 0xFFFF]
        for ids, aligned in _aligned(batches, a_path, b_path):
            at, doc = np.searchsorted(links, aligned.links), aligned.a_doc[aligned.a_last]
            totals = np.concatenate([[0], np.cumsum(counts[at])])[np.searchsorted(doc, np.arange(aligned.n_docs + 1))]
            n_groups = aligned.per_document(doc)
            columns = [aligned.per_document(aligned.a_doc), aligned.per_document(aligned.b_doc), n_groups, n_groups,
                       aligned.per_document(doc[best[at]]), np.diff(totals)]
            yield pa.record_batch([ids, *map(pa.array, columns), aligned.group_texts().cast(pa.string())],
                                  names=[c.split()[0] for c in _LINE.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(align, _LINE)


def align_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Alignment figures of every document and a digest of its groups; vocabularies from ``folder`` or TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
