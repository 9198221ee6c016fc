"""Document fingerprints from what follows common words, and how alike two of them are.

Each common word ("the", "of") is an anchor; with the next content words it makes a signature. Running text is
full of anchors, while menus, lists and boilerplate have few, so the set of signatures follows the prose. The
common words are those that make up a set share of some language's words, counted over all documents.

Two sets are as alike as the share of signatures that both have (Jaccard). It cannot exceed the ratio of their
sizes, so pairs of too different sizes are never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.llm.durable import durable
from equitab.llm.text import Bite, bites, mix
from equitab.sources.tables import read_table

COMMON_SHARE = 0.003
FEW_WORDS = 10_000  # added to a language's words, so that a handful of texts has no common words of its own
CHAIN = 2  # content words in a signature
LEAST_LIKENESS = 0.05
TEXT_AT_ONCE = 1 << 22

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_NO_WORD = np.ones(256, bool)
_NO_WORD[0x80:] = _NO_WORD[0x30:0x3A] = _NO_WORD[0x41:0x5B] = _NO_WORD[0x61:0x7B] = False
_FIRST_ID = np.iinfo(np.int64).min


def _lowered(column: pa.Array) -> Iterator[Bite]:
    for bite in bites(column, breaks=_NO_WORD):
        yield Bite(bite.first_row, _LOWER[bite.data], bite.offsets, _NO_WORD)


def common_words(documents: DataFrame, share: float = COMMON_SHARE) -> np.ndarray:
    """Sorted hashes of the words that make up ``share`` of the words of some language (null is one of them).

    A language has at most 1 / share of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = pc.fill_null(batch.column(1), "").dictionary_encode()
            place, names = coded.indices.to_numpy(), coded.dictionary
            for bite in _lowered(batch.column(0)):
                language = np.repeat(place[bite.first_row:bite.first_row + bite.n_docs], np.diff(bite.word_offsets))
                for i, name in enumerate(names):
                    words, n = np.unique(bite.word_hashes[language == i], return_counts=True)
                    keys = pa.array([None, *words.view(np.int64).tolist()], pa.int64())
                    yield pa.record_batch([pa.array([name.as_py()] * len(keys), pa.string()), keys, pa.array(np.append(n.sum(), n))], names=["lang", "word", "n"])

    found = documents.select("text", "lang").mapInArrow(count, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    found = durable(found.where(F.col("word").isNull() | (F.col("n") >= share * FEW_WORDS)))
    totals = found.where(F.col("word").isNull()).select("lang", F.col("n").alias("total"))
    common = found.where(F.col("word").isNotNull()).join(totals, "lang").where(F.col("n") >= share * (F.col("total") + FEW_WORDS))
    return np.unique(common.select("word").toArrow()["word"].to_numpy()).view(np.uint64)


class SignatureSets:
    """The signatures of some texts: sorted numbers, each a text's place and a 32-bit hash."""

    def __init__(self, column: pa.Array, common: np.ndarray):
        self.n_texts, found = len(column), [np.zeros(0, np.uint64)]
        common = np.sort(common)
        for bite in _lowered(column):
            words = bite.word_hashes
            doc = np.repeat(np.arange(bite.n_docs), np.diff(bite.word_offsets))
            anchor = np.zeros(len(words), bool)
            if len(common):
                anchor = common[np.minimum(np.searchsorted(common, words), len(common) - 1)] == words
            content, at = np.flatnonzero(~anchor), np.flatnonzero(anchor)
            behind = np.searchsorted(content, at)
            whole = behind + CHAIN <= len(content)
            at, behind = at[whole], behind[whole]
            whole = doc[content[behind + CHAIN - 1]] == doc[at] if len(at) else np.zeros(0, bool)
            at, behind = at[whole], behind[whole]
            chain = mix(words[at])
            for i in range(CHAIN):
                chain = mix(chain + words[content[behind + i]])
            bare = np.ones(bite.n_docs, bool)
            bare[doc[at]] = False
            single = np.flatnonzero(bare[doc])  # a text without a chain is known by its words
            place = np.concatenate([doc[at], doc[single]]) + bite.first_row
            found.append(np.unique(place.astype(np.uint64) << np.uint64(32) | np.concatenate([chain, mix(words[single])]) >> np.uint64(32)))
        self.codes = np.concatenate(found)

    @property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.codes, np.arange(self.n_texts + 1, dtype=np.uint64) << np.uint64(32))

    def packed(self) -> list[bytes]:
        """Each set as ascending unsigned 32-bit integers, the high byte first."""
        hashes, offsets = self.codes.astype(np.uint32).astype(">u4"), self.offsets.tolist()
        return [hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]


def likeness(a: SignatureSets, b: SignatureSets, ahead: int = 0, least: float = LEAST_LIKENESS) -> np.ndarray:
    """Of each text of ``a`` and the text of ``b`` that stands ``ahead`` places further: 0 for a likeness below ``least``.

    Pairs are sorted out by the sizes of their sets first. Two empty sets are the same.
    """
    n = min(a.n_texts, b.n_texts - ahead)
    size_a, size_b = np.diff(a.offsets)[:n], np.diff(b.offsets)[ahead:ahead + n]
    most = np.maximum(size_a, size_b)
    near = np.append(np.minimum(size_a, size_b) >= np.maximum(1, least * most), False)
    from_a = a.codes[:a.offsets[n]]
    from_b = b.codes[b.offsets[ahead]:b.offsets[ahead + n]] - (np.uint64(ahead) << np.uint64(32))
    from_a, from_b = (x[near[(x >> np.uint64(32)).astype(np.int64)]] for x in (from_a, from_b))
    shared = np.bincount((np.intersect1d(from_a, from_b, True) >> np.uint64(32)).astype(np.int64), minlength=n)[:n]
    found = shared / np.maximum(1, size_a + size_b - shared)
    return np.where(most == 0, 1.0, np.where(found >= least, found, 0.0))


def fingerprint_texts(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """``doc_id`` and ``fingerprint``, the set of signatures, for every row.

    Equal texts have equal fingerprints; a text without words (null, empty) has an empty one. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(SignatureSets(batch.column(1), shared.value).packed(), pa.binary())], names=["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint binary")


def _in_blocks(documents: DataFrame) -> DataFrame:
    """All texts, compressed, in blocks of neighbouring ids; each block also gets the first text of the next one (``guest``).

    Blocks are bounded by ids at equal shares of all rows. Ids descend, and the last block is followed by the first.
    """
    session = documents.sparkSession
    n_blocks = 4 * int(session.conf.get("spark.sql.shuffle.partitions"))
    shares = F.percentile_approx("doc_id", [i / n_blocks for i in range(1, n_blocks + 1)], 100 * n_blocks)
    starts = np.unique(np.array(documents.agg(shares).first()[0] or [_FIRST_ID], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(1).compress
        for batch in batches:
            ids = pc.fill_null(batch.column(0), int(_FIRST_ID)).to_numpy()
            block = np.minimum(np.searchsorted(starts, ids), len(starts) - 1)
            first = np.flatnonzero(starts[block] == ids)
            row = pa.array(np.concatenate([np.arange(len(ids)), first]))
            texts = pa.array([pack((t or "").encode()) for t in batch.column(1).to_pylist()], pa.binary())
            yield pa.record_batch([pa.array(np.concatenate([block, (block[first] + 1) % len(starts)])),
                                   pa.array(np.arange(len(row)) >= len(ids)), batch.column(0).take(row), texts.take(row)],
                                  names=["block", "guest", "doc_id", "packed"])

    dealt = documents.select("doc_id", "text").mapInArrow(deal, "block long, guest boolean, doc_id long, packed binary")
    return dealt.repartition("block").sortWithinPartitions("block", "guest", F.desc("doc_id"), "packed")


def compare_with_edited(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """Fingerprint every text and the same text with its last third taken from the start of the next one.

    The next text is the one with the next smaller ``doc_id`` (null is the smallest; equal ids follow each other by
    their compressed texts), and after the last comes the first. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and how
    like the text's own is to that of the edited (``near_edited``) and of the next text (``near_next``). A null
    text is an empty one; repeated rows each give a row; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(common)
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"

    def compare(ids: list[int], texts: list[str], is_row: list[bool]) -> pa.RecordBatch:
        """The rows among all texts but the last, each followed by its next text."""
        edited = [t[:len(t) - len(t) // 3] + after[:len(t) // 3] for t, after in zip(texts, texts[1:])]
        own, other = (SignatureSets(pa.array(x, pa.large_string()), shared.value) for x in (texts, edited))
        columns = [ids[:-1], [len(t) for t in texts[:-1]], [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                   own.packed()[:-1], other.packed(), likeness(own, other), likeness(own, own, 1)]
        names = [c.split()[0] for c in schema.split(", ")]
        types = pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64()
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names).filter(pa.array(is_row[:-1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        ids, texts, is_row, size = [], [], [], 0
        for batch in batches:
            for guest, key, packed in zip(*(batch.column(c).to_pylist() for c in ("guest", "doc_id", "packed"))):
                ids.append(key)
                texts.append(unpack(packed).decode())
                is_row.append(not guest)
                size += len(texts[-1])
                if size >= TEXT_AT_ONCE and len(texts) > 1:
                    yield compare(ids, texts, is_row)
                    ids, texts, is_row, size = ids[-1:], texts[-1:], is_row[-1:], len(texts[-1])
        if len(texts) > 1:
            yield compare(ids, texts, is_row)

    return _in_blocks(documents).mapInArrow(run, schema)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents as text, compared with those of their edited and next texts."""
    documents = read_table(spark, root, "documents")
    found = compare_with_edited(documents, common_words(documents))
    return found.withColumns({c: F.base64(c) for c in ("fingerprint", "edited_fingerprint")})
