"""Token ids as fixed-width bit fields in block files, with offsets for random access.

A packed corpus is a folder of Parquet files. Each row is a block of consecutive documents: their
ids as fields of the fewest bits that hold the vocabulary's largest id, the documents' keys and the
offset of each document in the block. A document, or any range of its ids, is read by unpacking
only the bytes that hold it. Documents stand in ascending order of their keys over files and blocks.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from equitab.llm.bpe import vocabulary_text
from equitab.llm.text import bites
from equitab.llm.word_values import WordFunction, WordValues, kept_values
from equitab.sources.store import work_root
from equitab.sources.tables import read_table

BLOCK_SCHEMA = "part int, block int, bits int, n_ids long, doc_ids array<long>, ends array<long>, packed binary"
SEPARATOR = "\x00"


def bits_for(largest_id: int) -> int:
    return max(1, int(largest_id).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Write each id in ``bits`` bits, lowest bit first."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    fields = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(fields.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """The ids from ``start`` to ``end``, reading only the bytes that hold them."""
    if bits == 16:
        return np.frombuffer(packed, "<u2", end - start, 2 * start).astype(np.uint32)
    first = start * bits // 8
    data = np.frombuffer(packed, np.uint8)[first:-(-end * bits // 8)]
    skip = start * bits - 8 * first
    fields = np.unpackbits(data, bitorder="little")[skip:skip + (end - start) * bits].reshape(-1, bits)
    return fields.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def library_encoder(vocabulary_json: str) -> WordFunction:
    """Encode words with the ``tokenizers`` library, in one call for many words.

    The vocabulary drops white space and never joins what it separates, so words can share a text.
    A zero character between two words, a token of its own, shows where each ends.
    """
    tokenizer = Tokenizer.from_str(vocabulary_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    mark, = tokenizer.encode(SEPARATOR, add_special_tokens=False).ids

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = f" {SEPARATOR} ".join("" if SEPARATOR in w else w for w in words) + f" {SEPARATOR}"
        ids = np.array(tokenizer.encode_batch_fast([plain], add_special_tokens=False)[0].ids, np.int32)
        ends = np.flatnonzero(ids == mark)
        lengths = np.diff(ends, prepend=-1) - 1
        if not (odd := [i for i, w in enumerate(words) if SEPARATOR in w]):
            return ids[ids != mark], lengths
        parts = np.split(ids[ids != mark], np.cumsum(lengths)[:-1])
        for i in odd:
            parts[i] = np.array(tokenizer.encode(words[i], add_special_tokens=False).ids, np.int32)
        return np.concatenate(parts), np.array([len(p) for p in parts])

    return encode


def write_packed(documents: DataFrame, path: str, values: Callable[[], WordValues], end_id: int,
                 bits: int) -> None:
    """Encode every text with the ids that ``values`` gives its words, add ``end_id`` to each document and write the packed corpus to ``path``.

    A null or empty text holds the end id alone. Repeated keys keep all their rows; null keys come
    first. Other columns are ignored. An empty table gives a corpus without blocks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block, words = TaskContext.get().partitionId(), 0, values()
        for batch in batches:
            for bite in bites(batch.column(1)):
                ids, counts = words.of(bite)
                ends = np.cumsum(counts + 1)
                filled = np.full(ends[-1], end_id, np.int32)
                inner = np.ones(len(filled), bool)
                inner[ends - 1] = False
                filled[inner] = ids
                keys = batch.column(0).slice(bite.first_row, bite.n_docs).to_pylist()
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": block, "bits": bits, "n_ids": len(filled), "doc_ids": keys,
                    "ends": ends.tolist(), "packed": pack(filled, bits)}], schema=_BLOCK_ARROW)
                block += 1

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path))


_BLOCK_ARROW = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("bits", pa.int32()), ("n_ids", pa.int64()),
                          ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary())])


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a packed corpus with ``start``, the number of ids in all blocks before each.

    Only the totals of the parts, one small row per written file, are summed in one place.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    sizes = blocks.select("part", "block", "n_ids").withColumn("within", within)
    starts = (sizes.join(parts.select("part", before.alias("before")), "part")
              .select("part", "block", (F.col("before") + F.col("within")).alias("start")))
    return blocks.join(starts, ["part", "block"])


def packed_digests(blocks: DataFrame) -> DataFrame:
    """Unpack every document of the blocks: its place in the corpus, length and checksum."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                starts = [0, *row["ends"][:-1]]
                ids = [unpack(row["packed"], row["bits"], a, b) for a, b in zip(starts, row["ends"])]
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()),
                                       pa.array([row["start"] + a for a in starts], pa.int64()),
                                       pa.array([len(x) for x in ids], pa.int64()),
                                       pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (blocks.select("bits", "doc_ids", "ends", "packed", "start")
            .mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as a packed corpus in the shared work folder and describe what it holds."""
    vocabulary = vocabulary_text()
    shared = spark.sparkContext.broadcast(vocabulary)
    path = f"{work_root(spark)}/packed_documents/{uuid.uuid4().hex}"
    largest = Tokenizer.from_str(vocabulary).get_vocab_size(with_added_tokens=True) - 1
    write_packed(read_table(spark, root, "documents"), path,
                 lambda: kept_values("library", shared.value, lambda: library_encoder(shared.value)), 2, bits_for(largest))
    return packed_digests(read_packed(spark, path))
