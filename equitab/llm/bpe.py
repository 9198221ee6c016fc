"""Byte-pair encoding and decoding with batched numpy merge rounds.

The symbols of many words lie in one flat array. In each round every word merges its pair of
lowest rank, found by binary search over the sorted keys of all known pairs; words without a known
pair are finished. The vocabulary is a public ``tokenizers`` file with word-end symbols; results
equal those of that library with ``add_special_tokens=False`` and, for decoding,
``skip_special_tokens=False``.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.llm.text import bites, spread
from equitab.llm.word_values import kept_values
from equitab.sources.tables import read_table

NO_RANK = np.int32(np.iinfo(np.int32).max)
# Pre-token pattern of the vocabulary file: contractions, letters, single digits, other signs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder of one vocabulary file, given as its JSON text."""

    def __init__(self, vocabulary_json: str):
        file = json.loads(vocabulary_json)
        vocabulary, suffix = file["model"]["vocab"], file["model"]["end_of_word_suffix"]
        names = _byte_characters()
        self._inner = np.array([vocabulary[c] for c in names], np.int32)
        self._final = np.array([vocabulary[c + suffix] for c in names], np.int32)
        pairs = [p if isinstance(p, list) else p.split(" ") for p in file["model"]["merges"]]
        left, right, made = (np.array([vocabulary[p] for p in column], np.int64)
                             for column in (*zip(*pairs), [a + b for a, b in pairs]))
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self._pair_keys, self._pair_ranks, self._made = keys[order], order.astype(np.int32), made.astype(np.int32)
        self._special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        tokens = {**{i: t for t, i in vocabulary.items()}, **{i: t for t, i in self._special.items()}}
        texts = [(tokens.get(i, "") + " ").encode() for i in range(max(tokens) + 1)]
        self._token_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self._token_length = np.array([len(t) for t in texts])
        self._token_start = np.cumsum(self._token_length) - self._token_length

    def _ranks(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The rank of each symbol with its right neighbour; none at the last symbol of a piece."""
        keys = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        found = np.full(len(symbols), NO_RANK)
        found[:-1] = np.where((self._pair_keys[at] == keys) & ~last[:-1], self._pair_ranks[at], NO_RANK)
        return found

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(("\n".join(pieces) + "\n").encode(), np.uint8)
        ends = np.flatnonzero(data == 10)
        lengths = np.diff(ends, prepend=-1) - 1
        data = data[data != 10]
        symbols, last = self._inner[data], np.zeros(len(data), bool)
        last[np.cumsum(lengths) - 1] = True
        symbols[last] = self._final[data[last]]
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        done_piece, done_symbols = [], []
        while len(symbols):
            ranks = self._ranks(symbols, last)
            first = np.flatnonzero(np.concatenate([[True], last[:-1]]))
            lowest = np.minimum.reduceat(ranks, first)
            size = np.diff(first, append=len(symbols))
            open_ = np.repeat(lowest != NO_RANK, size)
            done_piece.append(piece[~open_])
            done_symbols.append(symbols[~open_])
            merge = np.flatnonzero((ranks == np.repeat(lowest, size)) & open_)
            # Of overlapping pairs (aaa) the first, third, ... are merged.
            chain = np.diff(merge, prepend=-2) != 1
            place = np.arange(len(merge)) - np.maximum.accumulate(np.where(chain, np.arange(len(merge)), 0))
            merge = merge[place % 2 == 0]
            symbols[merge] = self._made[ranks[merge]]
            last[merge] = last[merge + 1]
            open_[merge + 1] = False
            symbols, last, piece = symbols[open_], last[open_], piece[open_]
        piece, symbols = np.concatenate(done_piece), np.concatenate(done_symbols)
        order = np.argsort(piece, kind="stable")
        return symbols[order], np.bincount(piece, minlength=len(pieces))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words without ASCII white space, and the number of ids of each."""
        pieces: list[str] = []
        counts = np.zeros(len(words), np.int64)
        special: list[tuple[int, int]] = []
        for i, word in enumerate(words):
            before = len(pieces)
            for part in self._split_special.split(word) if "<|" in word else (word,):
                if part in self._special:
                    special.append((len(pieces), self._special[part]))
                    pieces.append("!")  # holds the place of the special id
                else:
                    # Each capital is lowered alone, so a final sigma takes no form of its own.
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                    pieces += PIECES.findall(part)
            counts[i] = len(pieces) - before
        if not pieces:
            return np.zeros(0, np.int32), counts
        ids, sizes = self._encode_pieces(pieces)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        for at, token in special:
            ids[starts[at]] = token
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(starts[total])

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts with a space between them, in UTF-8."""
        return self._token_bytes[spread(self._token_start[ids], self._token_length[ids])][:-1].tobytes()


@lru_cache(1)
def codec_of(vocabulary_json: str) -> BytePairCodec:
    return BytePairCodec(vocabulary_json)


def bpe_round_trip(documents: DataFrame, vocabulary_json: str, decode: bool = True) -> DataFrame:
    """Encode every text and, if asked to, decode the ids again.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, else null. A null or
    empty text has no ids and decodes to an empty text; repeated rows each give a row; other
    columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        values = kept_values("bpe", shared.value, lambda: codec.encode_words)
        for batch in batches:
            for bite in bites(batch.column(1)):
                ids, counts = values.of(bite)
                ends = np.cumsum(counts).tolist()
                parts = [ids[a:b] for a, b in zip([0, *ends], ends)]
                yield pa.record_batch([batch.column(0).slice(bite.first_row, bite.n_docs),
                                       pa.array([p.astype("<u4").tobytes() for p in parts], pa.binary()),
                                       pa.array([codec.decode(p).decode() if decode else None for p in parts], pa.string())],
                                      names=["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")


def vocabulary_text(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file's text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    coded = bpe_round_trip(read_table(spark, root, "documents"), vocabulary_text())
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
