"""Phrases whose words belong together: word sequences far more frequent than their parts suggest.

Words get numbers by frequency, so the pairs that occur most lie close together in the table of all pairs.
Each task counts that table in square tiles: a well-filled tile by direct address, the others as sorted
coordinates. Frequent pairs are then numbered in the same way, and two pairs that overlap by a word make a
phrase of three. Only the ``RANKED`` most frequent words or pairs are numbered and sent to all tasks; beyond
them a hash takes the number's place, which costs room in the shuffle and changes no count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from equitab.llm.durable import durable
from equitab.llm.text import Bite, bites, group_starts, mix, spread
from equitab.sources.tables import read_table

RANKED = 1 << 20
SIDE_BITS = 10  # a tile has 2**10 rows and columns
WELL_FILLED = 1 << (2 * SIDE_BITS - 4)
BITE = 1 << 20
PAIRS_AT_ONCE = 1 << 20
RARE = -1

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_BREAKS = _ENDS_PIECE.copy()
_BREAKS[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


@dataclass(frozen=True)
class Ranks:
    """Numbers by frequency for hashed words or pairs; ``complete`` if no frequent one is left out."""

    keys: np.ndarray
    numbers: np.ndarray
    complete: bool

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; else RARE or, if it could be frequent all the same, a negative hash."""
        other = np.full(len(keys), RARE) if self.complete else -2 - (keys >> np.uint64(2)).astype(np.int64)
        if not len(self.keys):
            return other
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.numbers[at], other)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first.view(np.uint64)) + second.view(np.uint64))


def _language_hash(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


def _word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Bite, np.ndarray, np.ndarray, list[str]]]:
    """For each bite of (text, lang): its words' hashes, their languages' places in a list, and that list."""
    for batch in batches:
        coded = pc.fill_null(batch.column(1), "und").dictionary_encode()
        place, names = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        salt = np.array([_language_hash(n) for n in names], np.uint64)
        for raw in bites(batch.column(0), BITE, _BREAKS):
            bite = Bite(raw.first_row, _LOWER[raw.data], raw.offsets, _BREAKS)
            language = np.repeat(place[raw.first_row:raw.first_row + raw.n_docs], np.diff(bite.word_offsets))
            yield bite, mix(bite.word_hashes + salt[language]), language, names


def count_words(documents: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``key`` and count ``n``; an empty word stands for all words of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bite, keys, language, names in _word_keys(batches):
            found, first, n = np.unique(keys, return_index=True, return_counts=True)
            starts, ends = (x[first] for x in bite.words)
            size = ends - starts
            offsets = np.concatenate([[0], np.cumsum(size)])
            letters = bite.data[spread(starts, size)]
            words = pa.Array.from_buffers(pa.large_string(), len(found), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
            lang = pa.DictionaryArray.from_arrays(pa.array(language[first]), pa.array(names, pa.string())).cast(pa.string())
            yield pa.record_batch([lang, words.cast(pa.string()), pa.array(found.view(np.int64)), pa.array(n)], names=["lang", "word", "key", "n"])
            total = np.bincount(language, minlength=len(names))
            yield pa.record_batch([pa.array(names, pa.string()), pa.array([""] * len(names), pa.string()),
                                   pa.array(np.zeros(len(names), np.int64)), pa.array(total)], names=["lang", "word", "key", "n"])

    found = documents.select("text", "lang").mapInArrow(count, "lang string, word string, key long, n long")
    return found.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def rank(counted: DataFrame, ranked: int) -> Ranks:
    """Number at most ``ranked`` of the rows (``key``, ``n``), the most frequent first."""
    step = F.floor(F.log2("n") * 16)
    sizes = sorted(counted.groupBy(step.alias("step")).count().collect(), reverse=True)  # a few hundred rows at most
    total = np.cumsum([r["count"] for r in sizes])
    fits = int(np.searchsorted(total, ranked, "right"))
    if not fits:
        return Ranks(np.zeros(0, np.uint64), np.zeros(0, np.int64), not sizes)
    table = counted.where(step >= sizes[fits - 1]["step"]).select("key", "n").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    keys = keys[np.lexsort((keys, -table["n"].to_numpy()))]
    order = np.argsort(keys)
    return Ranks(keys[order], order, fits == len(sizes))


def count_in_tiles(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The distinct pairs and how often each occurs, tile by tile."""
    numbered = (first >= 0) & (second >= 0)
    a, b = first[numbered], second[numbered]
    tile = a >> SIDE_BITS << 32 | b >> SIDE_BITS
    tiles, place, filled = np.unique(tile, return_inverse=True, return_counts=True)
    inner = (a & (1 << SIDE_BITS) - 1) << SIDE_BITS | b & (1 << SIDE_BITS) - 1
    for t in np.flatnonzero(filled >= WELL_FILLED):
        counts = np.bincount(inner[place == t], minlength=1 << 2 * SIDE_BITS)
        cells = np.flatnonzero(counts)
        yield ((tiles[t] >> 32 << SIDE_BITS) + (cells >> SIDE_BITS), ((tiles[t] & 0xFFFFFFFF) << SIDE_BITS) + (cells & (1 << SIDE_BITS) - 1), counts[cells])
    sparse = filled[place] < WELL_FILLED
    codes, counts = np.unique(a[sparse] << 32 | b[sparse], return_counts=True)
    yield codes >> 32, codes & 0xFFFFFFFF, counts
    a, b = first[~numbered], second[~numbered]
    order = np.lexsort((b, a))
    starts = np.flatnonzero(group_starts(a[order], b[order])) if len(a) else order
    yield a[order][starts], b[order][starts], np.diff(starts, append=len(a))


def _neighbours(bite: Bite, keys: np.ndarray, levels: list[Ranks]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the phrases that begin at neighbouring words, where both are frequent and share a piece."""
    ids = levels[0].of(keys)
    piece = np.cumsum(_ENDS_PIECE[bite.data])[bite.words[0]]
    doc = np.repeat(np.arange(bite.n_docs), np.diff(bite.word_offsets))
    joined = (piece[1:] == piece[:-1]) & (doc[1:] == doc[:-1])
    for ranks in levels[1:]:
        use = np.flatnonzero(joined & (ids[1:] != RARE) & (ids[:-1] != RARE))
        longer = np.full(max(0, len(ids) - 1), RARE)
        longer[use] = ranks.of(pair_keys(ids[use], ids[use + 1]))
        ids, joined = longer, joined[1:]
    use = np.flatnonzero(joined & (ids[1:] != RARE) & (ids[:-1] != RARE))
    return ids[use], ids[use + 1]


def count_neighbours(documents: DataFrame, levels: Broadcast) -> DataFrame:
    """How often two phrases of the last level begin at neighbouring words: ``first``, ``second``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            if waiting:
                for columns in count_in_tiles(*(np.concatenate(x) for x in zip(*waiting))):
                    yield pa.record_batch([pa.array(c) for c in columns], names=["first", "second", "n"])

        for bite, keys, _, _ in _word_keys(batches):
            waiting.append(_neighbours(bite, keys, levels.value))
            size += len(waiting[-1][0])
            if size >= PAIRS_AT_ONCE:
                yield from counted()
                waiting, size = [], 0
        yield from counted()

    found = documents.select("text", "lang").mapInArrow(count, "first long, second long, n long")
    return found.groupBy("first", "second").agg(F.sum("n").alias("n"))


def _with_column(counted: DataFrame, name: str, inputs: tuple[str, ...], values: Callable[..., np.ndarray]) -> DataFrame:
    """Add a column of whole numbers worked out from others."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = values(*(batch.column(c).to_numpy() for c in inputs))
            yield pa.record_batch([*batch.columns, pa.array(column.view(np.int64))], names=[*batch.schema.names, name])

    return counted.mapInArrow(add, StructType([*counted.schema, StructField(name, LongType())]))


def _with_numbers(counted: DataFrame, levels: Broadcast) -> DataFrame:
    """Add the ``id`` under which a row (``key``) is counted at the next level."""
    return _with_column(counted, "id", ("key",), lambda key: levels.value[-1].of(key.view(np.uint64)))


def _score(a: str, l: str, r: str) -> Column:
    """floor(1,000,000 a a / (l r)), exact beyond 64 bits."""
    return F.expr(f"(cast({a} as decimal(15, 0)) * cast({a} as decimal(15, 0)) * 1000000bd) div (cast({l} as decimal(15, 0)) * cast({r} as decimal(15, 0)))")


def find_phrases(documents: DataFrame, least: int = 10, covered_percent: int = 50, ranked: int = RANKED) -> DataFrame:
    """All phrases of two or three words that occur ``least`` times in a language, and how closely they hold together.

    Texts are lower-cased (A to Z) and cut into pieces at ``. , ; : ! ?`` and line ends; a phrase lies inside one
    piece. Returns ``lang`` (null: ``und``), ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two parts
    at its weakest cut, ``n`` (all words of the language) and ``score``, a a / (l r) in millionths. A pair is left
    out if a phrase of three holds it at least ``covered_percent`` of the times it occurs. A null text is an empty one;
    repeated rows count each time; other columns are ignored.
    """
    context = documents.sparkSession.sparkContext
    counted = durable(count_words(documents).where((F.col("n") >= least) | (F.col("word") == "")))
    frequent = counted.where((F.col("word") != "") & (F.col("n") >= least))
    levels = context.broadcast([rank(frequent, ranked)])
    words = _with_numbers(frequent, levels).select("id", "lang", "word", "n")

    pairs = durable(_with_column(count_neighbours(documents, levels).where(F.col("n") >= least), "key", ("first", "second"), pair_keys))
    deeper = context.broadcast([*levels.value, rank(pairs, ranked)])
    left, right = (words.select(*[F.col(c).alias(f"{side}_{c}") for c in words.columns]) for side in ("left", "right"))
    pairs = (_with_numbers(pairs, deeper).join(left, F.col("first") == F.col("left_id")).join(right, F.col("second") == F.col("right_id"))
             .select("id", F.col("left_lang").alias("lang"), F.concat_ws(" ", "left_word", "right_word").alias("phrase"),
                     "right_word", "n", "left_n", "right_n"))
    pairs = durable(pairs)

    triples = count_neighbours(documents, deeper).where(F.col("n") >= least)
    left, right = (pairs.select(*[F.col(c).alias(f"{side}_{c}") for c in pairs.columns]) for side in ("p", "q"))
    triples = triples.join(left, F.col("first") == F.col("p_id")).join(right, F.col("second") == F.col("q_id"))
    triples = triples.withColumns({"early": _score("n", "p_left_n", "q_n"), "late": _score("n", "p_n", "q_right_n")})
    triples = durable(triples.select("first", "second", F.col("p_lang").alias("lang"), F.concat_ws(" ", "p_phrase", "q_right_word").alias("phrase"),
                                     F.col("n").alias("a"), F.least("early", "late").alias("score"),
                                     F.when(F.col("early") <= F.col("late"), F.struct(F.col("p_left_n").alias("l"), F.col("q_n").alias("r")))
                                     .otherwise(F.struct(F.col("p_n").alias("l"), F.col("q_right_n").alias("r"))).alias("cut")))

    inside = triples.select(F.explode(F.array("first", "second")).alias("id"), "a").groupBy("id").agg(F.max("a").alias("longer"))
    alone = pairs.join(inside, "id", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("n")))
    columns = ("lang", "phrase", "a", "l", "r", "score")
    found = (alone.select("lang", "phrase", F.col("n").alias("a"), F.col("left_n").alias("l"), F.col("right_n").alias("r"),
                          _score("n", "left_n", "right_n").alias("score"))
             .unionByName(triples.select("lang", "phrase", "a", "cut.l", "cut.r", "score")))
    totals = counted.where(F.col("word") == "").select("lang", "n")
    return found.join(totals, "lang").select(*columns[:5], "n", "score")


def best_phrases(phrases: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language with their ``rank``: by score, then count, then letters.

    Each language is first cut down in as many parts as a shuffle has, so no task sorts all of its phrases.
    """
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    near = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    return near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def mine_document_phrases(spark: SparkSession, root: str, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of the documents."""
    found = best_phrases(find_phrases(read_table(spark, root, "documents")), top)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
