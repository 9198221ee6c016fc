"""Near-duplicate documents by an exact Jaccard join over word shingles.

Two sets that overlap enough must share tokens among the first ones of each in any common order;
rare tokens come first here. A longer prefix costs more index entries, but then several of its
tokens must match, which spares candidates. Each document takes the prefix that costs least by the
estimated frequency of its tokens, and a pair must share as many prefix tokens as the less
demanding of its two documents asks for.

A large group of near copies would still give a candidate for each pair of its members. So documents
that share a prefix token are first compared with one of them only, the one with the fewest prefix
tokens of its own: edits make new tokens, so it is closest to what the others were copied from. The components
of the links found this way are then known, and only pairs from different components remain.

Copies with too many edits stay outside such a component and would meet all of it again. But two sets
compared with the same document, their hub, can only be similar if they share enough tokens that the hub
lacks, or if their common parts with the hub are large enough by themselves. So sets of one hub meet
over the tokens that they hold beyond it, which are few and rare. A set that is far from its hub meets
others by its prefix tokens, but not those that the two counts of tokens shared with the hub rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitab.llm.components import components
from equitab.llm.durable import durable
from equitab.llm.repeats import record_batch
from equitab.llm.text import BYTE_VALUE, Bite, RangeHash, bites, group_starts, mix, spread
from equitab.sources.tables import read_table

SHINGLE, PERCENT = 5, 80
DOC_SHIFT = np.uint64(54)
SHINGLE_MASK = (np.uint64(1) << DOC_SHIFT) - np.uint64(1)
PREFIX_STEPS = (1, 2, 4, 8)  # how many prefix tokens may be asked for
FREQUENT_IN_BATCH = 4
FREQUENT_TOKENS = 1 << 20  # bound of the broadcast frequency table
PAIRS_PER_TASK_KEY = 500

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

COMPARED = "a long, b long, linked boolean, common long, size long, hub_size long, beyond array<long>"
POSTING = "token long, size int, doc_id long, level int, asks int, twin long"
WITH_HUB = "token long, size int, doc_id long, own int, hub long, hub_size int"


def shingle_sets(bite: Bite, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document, sorted: 54-bit hashes, and where each document starts."""
    hashes = RangeHash(BYTE_VALUE[_LOWER[bite.data]]).of(*bite.words)
    words = RangeHash(hashes)
    counts = np.diff(bite.word_offsets)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    doc = np.repeat(np.arange(len(counts)), n)
    start = spread(bite.word_offsets[:-1], n)
    found = words.of(start, np.minimum(start + width, bite.word_offsets[doc + 1]))
    packed = np.sort(doc.astype(np.uint64) << DOC_SHIFT | found & SHINGLE_MASK)
    packed = packed[group_starts(packed)] if len(packed) else packed
    sizes = np.bincount((packed >> DOC_SHIFT).astype(np.int64), minlength=len(counts))
    return packed & SHINGLE_MASK, np.concatenate([[0], np.cumsum(sizes)])


def frequent_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents share, with their counts, from all texts.

    A batch reports what it holds several times. A shingle is kept if it makes up a 2**-20 share of
    all tokens, so there are at most 2**20 of them. They decide the order of tokens, not results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.sort(np.concatenate([shingle_sets(b)[0] for b in bites(batch.column(0))] or [np.zeros(0, np.uint64)]))
            if len(tokens):
                first = np.flatnonzero(group_starts(tokens))
                n = np.diff(first, append=len(tokens))
                often = n >= FREQUENT_IN_BATCH
                yield record_batch({"token": np.append(tokens[first[often]].astype(np.int64), -1),
                                    "n": np.append(n[often], len(tokens))}, "token long, n long")

    totals = durable(documents.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")))
    total = totals.where("token = -1").agg(F.max("n")).first()[0] or 0
    rows = totals.where((F.col("token") >= 0) & (F.col("n") >= max(16, total // FREQUENT_TOKENS))).toPandas().sort_values("token")
    return rows["token"].to_numpy(np.uint64), rows["n"].to_numpy(np.int64)


def least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """The fewest tokens that a set of this size shares with any set similar enough."""
    return -(-size * percent // 100)


def prefixes(tokens: np.ndarray, offsets: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, ...]:
    """Token, document and level of each prefix entry; matches asked for by each document.

    The level says from which number of matches on a token belongs to the prefix.
    """
    sizes = np.diff(offsets)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    count = np.zeros(len(tokens), np.int64)
    if len(frequent[0]):
        at = np.minimum(np.searchsorted(frequent[0], tokens), len(frequent[0]) - 1)
        count = np.where(frequent[0][at] == tokens, frequent[1][at], 0)
    order = np.lexsort((tokens, count, doc))
    tokens, count = tokens[order], count[order]
    rank = np.arange(len(tokens)) - offsets[doc]
    base = sizes - least_overlap(sizes, percent)  # a prefix for one match has one token more
    running = np.concatenate([[0], np.cumsum(count + 1)])
    asks, cheapest = np.ones(len(sizes), np.int64), np.full(len(sizes), np.inf)
    for step in PREFIX_STEPS:
        end = offsets[:-1] + np.minimum(base + step, sizes)
        entries = running[end] - running[offsets[:-1]]
        # Entries to read, and candidates to verify: at most one for every ``step`` matches.
        cost = np.where(base + step <= sizes, (base + step) + entries / step, np.inf)
        better = cost < cheapest
        asks, cheapest = np.where(better, step, asks), np.minimum(cost, cheapest)
    inside = rank < (base + asks)[doc]
    return tokens[inside], doc[inside], np.maximum(1, rank - base[doc] + 1)[inside], asks


def _postings(documents: DataFrame, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """Prefix tokens, and one row of level 0 for each document with its set's size.

    Of documents of a batch whose sets are equal only the first has tokens; it is the others' twin.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[int, int], int] = {}
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for bite in bites(batch.column(1)):
                tokens, offsets = shingle_sets(bite)
                own, sizes = ids[bite.first_row:bite.first_row + bite.n_docs], np.diff(offsets)
                sums = [np.concatenate([[0], np.cumsum(mix(tokens ^ np.uint64(salt)), dtype=np.uint64)]) for salt in (0, 1 << 60)]
                marks = zip(*((s[offsets[1:]] - s[offsets[:-1]]).tolist() for s in sums))
                twin = np.array([seen.setdefault(mark, i) if n else i for mark, i, n in zip(marks, own.tolist(), sizes.tolist())], np.int64)
                token, doc, level, asks = prefixes(tokens, offsets, shared.value, percent)
                use = (twin == own)[doc]
                token, doc, level = token[use], doc[use], level[use]
                yield record_batch({
                    "token": np.concatenate([token.astype(np.int64), -1 - (mix(own.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)]),
                    "size": np.concatenate([sizes[doc], sizes]), "doc_id": np.concatenate([own[doc], own]),
                    "level": np.concatenate([level, np.zeros(len(own), np.int64)]),
                    "asks": np.concatenate([asks[doc], asks]), "twin": np.concatenate([own[doc], twin])}, POSTING)

    return documents.mapInArrow(emit, POSTING)


def _size_windows(token: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """First rows of the windows of one token and fitting sizes, for rows sorted by token and size."""
    starts = np.flatnonzero(group_starts(token))
    ends, more = np.append(starts[1:], len(token)), []
    wide = size[ends - 1] * percent > size[starts] * 100
    for start, end in zip(starts[wide].tolist(), ends[wide].tolist()):
        while size[end - 1] * percent > size[start] * 100:
            start += int(np.searchsorted(size[start:end], size[start] * 100 // percent, "right"))
            more.append(start)
    return np.sort(np.concatenate([starts, np.array(more, np.int64)]))


def _name_hubs(percent: int):
    """Name the hub of each row: of its token and a fitting size, the document with the fewest tokens of its own.

    Rows come in order of token, size and document. A hub itself gets the hub before it, if that fits.
    """
    names = [f.split()[0] for f in WITH_HUB.split(", ")]

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = {"token": -1, "size": 0, "doc_id": 0}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = {n: batch.column(i).to_numpy().astype(np.int64) for i, n in enumerate(names)}
            first = _size_windows(x["token"], x["size"], percent)
            window = np.repeat(np.arange(len(first)), np.diff(first, append=len(x["token"])))
            hub = np.lexsort((x["doc_id"], x["own"], window))[first]
            token, size, doc = (np.append(old, x[n][hub]) for n, old in last.items())
            x["hub"], x["hub_size"] = doc[1:][window], size[1:][window]
            fits = (token[1:] == token[:-1]) & (np.maximum(size[1:], size[:-1]) * percent <= np.minimum(size[1:], size[:-1]) * 100)
            x["hub"][hub[fits]], x["hub_size"][hub[fits]] = doc[:-1][fits], size[:-1][fits]
            last = {"token": token[-1], "size": size[-1], "doc_id": doc[-1]}
            yield record_batch(x, WITH_HUB)

    return name


def _meet(percent: int):
    """Keep postings whose token is shared by a set of fitting size.

    Rows come in order of token, size and document. Sizes fit best between neighbours, so a row is
    kept if it fits the one before or after.
    """
    names = [f.split()[0] for f in POSTING.split(", ")]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_fits = {n: np.zeros(0, np.int64) for n in names}, False  # the last row waits for its right neighbour
        for batch in chain(batches, [None]):
            x = held if batch is None else {
                n: np.concatenate([held[n], batch.column(i).to_numpy().astype(np.int64)]) for i, n in enumerate(names)}
            if not len(x["token"]):
                continue
            fits = np.zeros(len(x["token"]) + 1, bool)
            fits[0] = held_fits
            fits[1:-1] = (x["token"][1:] == x["token"][:-1]) & (x["size"][1:] * percent <= x["size"][:-1] * 100)
            ready = len(x["token"]) - (batch is not None)
            keep = np.flatnonzero((fits[:-1] | fits[1:])[:ready] | (x["level"][:ready] == 0))
            yield record_batch({n: x[n][keep] for n in names}, POSTING)
            held, held_fits = {n: x[n][ready:] for n in names}, bool(fits[-2])

    return meet


def _pairs_with_hubs(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs of a hub ``a`` and a document ``b`` to compare first; ``central`` marks the hub that shares most with ``b``."""
    prefix = F.least(F.col("size"), F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)
    own = prefix - F.count("*").over(Window.partitionBy("doc_id"))
    rows = postings.where("level = 1").select("token", "size", "doc_id", own.cast("int").alias("own"), F.col("doc_id").alias("hub"),
                                              F.col("size").alias("hub_size"))
    named = rows.repartition("token").sortWithinPartitions("token", "size", "doc_id").mapInArrow(_name_hubs(percent), WITH_HUB)
    return (named.where("hub <> doc_id").groupBy(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
            .agg(F.count("*").alias("shared"), F.first(_fewest_shared(F.col("size"), F.col("hub_size"), 1, percent)).alias("least"))
            .withColumn("central", F.col("a") == F.max_by("a", F.struct("shared", "a")).over(Window.partitionBy("b")))
            .where("shared >= least or central and shared > 1").select("a", "b", "central"))


def _packed_texts(documents: DataFrame) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [pa.compress(t.encode(), "zstd", asbytes=True) for t in batch.column(1).to_pylist()]
            sizes = pc.binary_length(batch.column(1)).cast(pa.int64())
            yield pa.record_batch([batch.column(0), sizes, pa.array(texts, pa.binary())], names=["doc_id", "bytes", "packed"])

    return documents.mapInArrow(pack, "doc_id long, bytes long, packed binary")


def compared_pairs(pairs: DataFrame, packed: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Shingle sets of the pairs (a, b) compared: those that are similar enough, as ``linked``.

    For pairs marked ``central``, ``beyond`` holds the tokens that only ``b`` has, ``common`` and
    ``size`` count the shared tokens and those of ``b``, and ``hub_size`` those of ``a``. They are also
    returned if not linked; ``beyond`` is null below the similarity at which both could still have a common
    neighbour.
    The pairs of one document ``a`` are split over several keys, each with a copy of its text.
    """
    keys = pairs.groupBy("a").agg(F.ceil(F.count("*") / PAIRS_PER_TASK_KEY).alias("keys"))
    dealt = pairs.join(keys, "a").select("a", "b", "central", F.pmod(F.xxhash64("b"), "keys").alias("salt"))
    visits = dealt.select("a", "salt", F.col("b").alias("doc_id"), F.when(F.col("central"), 2).otherwise(1).alias("rank")).union(
        dealt.select("a", "salt", F.col("a").alias("doc_id"), F.lit(0).alias("rank")).distinct())
    rows = (visits.join(packed, "doc_id").select("a", "salt", "rank", "doc_id", "bytes", "packed")
            .repartition("a", "salt").sortWithinPartitions("a", "salt", "rank"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, np.uint64)
        for batch in batches:
            a, rank, doc, sizes = (batch.column(i).to_numpy() for i in (0, 2, 3, 4))
            found, beyond = [], []
            for at in range(0, batch.num_rows, 256):
                part = batch.column(5).slice(at, 256).to_pylist()
                texts = pa.array([pa.decompress(t, int(n), "zstd", asbytes=True) for t, n in zip(part, sizes[at:at + 256])], pa.binary())
                for bite in bites(texts.cast(pa.string())):
                    tokens, offsets = shingle_sets(bite)
                    for i in range(bite.n_docs):
                        row, other = at + bite.first_row + i, tokens[offsets[i]:offsets[i + 1]]
                        if rank[row] == 0:
                            own = other
                            continue
                        both = len(np.intersect1d(own, other, assume_unique=True))
                        either = len(own) + len(other) - both
                        linked, central = both > 0 and 100 * both >= percent * either, rank[row] == 2
                        if linked or central and both:
                            near = central and 100 * both >= (2 * percent - 100) * either
                            found.append((a[row], doc[row], linked, both, len(other), len(own)))
                            beyond.append(np.setdiff1d(other, own, assume_unique=True).astype(np.int64) if near else None)
            columns = np.array(found, np.int64).reshape(-1, 6).T
            yield pa.record_batch([*(pa.array(c) for c in columns[:2]), pa.array(columns[2] > 0), *(pa.array(c) for c in columns[3:]),
                                   pa.array(beyond, pa.list_(pa.int64()))], names=[f.split()[0] for f in COMPARED.split(", ")])

    return rows.mapInArrow(verify, COMPARED)


def _fewest_shared(size: Column, other: Column, asked: Column | int, percent: int) -> Column:
    """How many prefix tokens two similar sets share at least.

    Of the prefix that ends first in the common order, every token that both sets hold is in both
    prefixes. So the tokens that the prefixes do not share must all be found after its end.
    """
    needed = F.ceil((size + other) * percent / (100 + percent))
    behind = F.ceil(F.greatest(size, other) * percent / 100)
    return F.greatest(F.lit(asked) if isinstance(asked, int) else asked, needed - behind + asked)


def _across(rows: DataFrame, keys: list[str], block: str) -> tuple[DataFrame, DataFrame, Column]:
    """Both sides, and the condition, of a join on ``keys`` of rows of different blocks and groups.

    Rows of a key's largest block meet only rows of the others, never each other. ``entries`` counts the
    keys of a document that other groups hold too: it can share no more than these with any of them.
    """
    main = (rows.groupBy(*keys, block).agg(F.count("*").alias("count"), F.min("group").alias("low"), F.max("group").alias("high"))
            .groupBy(*keys).agg(F.max_by(block, F.struct("count", block)).alias("main"), F.count("*").alias("blocks"),
                                F.min("low").alias("low"), F.max("high").alias("high"))
            .where("blocks > 1 and low < high").select(*keys, "main"))
    mixed = durable(rows.join(main, keys).withColumn("entries", F.count("*").over(Window.partitionBy("doc_id"))))
    condition = (F.col(f"l.{block}") != F.col(f"r.{block}")) & (F.col("l.group") != F.col("r.group")) & (
        (F.col(f"r.{block}") == F.col("r.main")) | (F.col("l.doc_id") < F.col("r.doc_id")))
    for key in keys:
        condition = (F.col(f"l.{key}") == F.col(f"r.{key}")) & condition
    return mixed.where(F.col(block) != F.col("main")).alias("l"), mixed.alias("r"), condition


def _pair_columns() -> tuple[Column, Column]:
    return F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b")


def _open_pairs(postings: DataFrame, grouped: DataFrame, measured: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of different components and hubs that share as many prefix tokens as they must.

    Two sets share at most the smaller of their common parts with a hub and the smaller of their parts beyond it.
    Without a hub, a set is its own.
    """
    around = F.when(F.col("near"), F.col("hub"))
    rows = (postings.join(grouped, "doc_id", "left").join(measured.select("doc_id", "hub", "common", "near"), "doc_id", "left")
            .withColumn("group", F.coalesce("group", "doc_id"))
            .select("token", "doc_id", "size", "level", "asks", "group", F.coalesce("hub", "doc_id").alias("hub"),
                    F.coalesce(F.col("common").cast("int"), "size").alias("common"),
                    F.xxhash64(F.coalesce(around, "group"), around.isNull()).alias("block")))
    left, right, condition = _across(rows, ["token"], "block")
    most = F.least("l.common", "r.common") + F.least(F.col("l.size") - F.col("l.common"), F.col("r.size") - F.col("r.common"))
    needed = F.ceil((F.col("l.size") + F.col("r.size")) * percent / (100 + percent))
    asked = F.least("l.asks", "r.asks")
    least = _fewest_shared(F.col("l.size"), F.col("r.size"), asked, percent)
    pairs = left.join(right, condition & (F.col("l.size") * percent <= F.col("r.size") * 100)
                      & (F.col("r.size") * percent <= F.col("l.size") * 100)
                      & (F.greatest("l.level", "r.level") <= asked) & (F.least("l.entries", "r.entries") >= least)
                      & ((F.col("l.hub") != F.col("r.hub")) | (most >= needed))
                      & (F.col("l.hub") != F.col("r.doc_id")) & (F.col("r.hub") != F.col("l.doc_id")))  # compared already
    return (pairs.groupBy(*_pair_columns()).agg(F.count("*").alias("shared"), F.first(least).alias("least"))
            .where("shared >= least").select("a", "b"))


def _pairs_around_hubs(around: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of different components among the documents compared with the same hub.

    What two sets share lies in both common parts with the hub, or beyond it in both sets.
    """
    rows = around.join(grouped, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    inside = F.least("l.common", "r.common")
    needed = F.ceil((F.col("l.size") + F.col("r.size")) * percent / (100 + percent))
    left, right, condition = _across(rows.select("hub", F.explode("beyond").alias("token"), "doc_id", "group", "common", "size"),
                                     ["hub", "token"], "group")
    beyond = (left.join(right, condition & (F.least("l.entries", "r.entries") >= needed - inside)).groupBy(*_pair_columns())
              .agg(F.count("*").alias("shared"), F.first(needed - inside).alias("least")).where("shared >= least").select("a", "b"))
    # Without such a token, one of the two is not linked with the hub, and the other is smaller than the hub.
    few = rows.drop("beyond")
    within = few.where("not linked").alias("l").join(
        few.where("size < hub_size").alias("r"),
        (F.col("l.hub") == F.col("r.hub")) & (F.col("l.group") != F.col("r.group")) & (inside >= needed)).select(*_pair_columns())
    return beyond.union(within)


def near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The component of each document among links of at least ``percent`` Jaccard similarity.

    Sets hold the distinct runs of five words, ASCII letters lowered; a text of fewer words is one
    shingle, and one without words (or a null text) has none and no links. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to. Repeated rows each
    give a row; rows with a null ``doc_id`` are left out; other columns are ignored.
    """
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    postings = _postings(texts, frequent_shingles(texts), percent)
    rows = durable(postings.repartition("token").sortWithinPartitions("token", "size", "doc_id").mapInArrow(_meet(percent), POSTING))
    sets, shared = rows.where("level = 0"), rows.where("level > 0")
    packed = durable(_packed_texts(texts.where("text is not null")).join(shared.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]))
    compared = durable(compared_pairs(_pairs_with_hubs(shared, percent), packed, percent))
    links = compared.where("linked").select("a", "b")
    measured = (compared.where("beyond is not null or not linked").withColumnsRenamed({"a": "hub", "b": "doc_id"})
                .withColumn("near", F.col("beyond").isNotNull()))
    around = measured.where("near").drop("near")
    linked = components(links).toDF("doc_id", "group")
    pairs = _open_pairs(shared, linked, measured, percent).union(_pairs_around_hubs(around, linked, percent)).distinct()
    others = compared_pairs(pairs.withColumn("central", F.lit(False)), packed, percent).select("a", "b")
    grouped = components(links.union(others).union(sets.where("twin <> doc_id").select("twin", "doc_id")))
    return sets.join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, root, "documents"))
