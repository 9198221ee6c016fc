"""Benchmark items inside training documents, at up to 15 % edits and without loss.

An item with few edits holds places with fewer still. It is dealt into parts of about thirteen
characters, and the parts into blocks of up to four. Of an item within the limit at least one block
of g parts has at most 2g - 1 edits, and at least one part of that block at most one. A text is
therefore looked through for such parts: two strings that differ by one edit agree once a character
is left out of each, so the windows of the text, each without one of its characters, are looked up
among the parts without one of theirs. What is found is checked block by block, and at last by the
exact edit distance of the whole item.

Texts are compared in lower case, without ASCII signs and with single spaces.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.llm.repeats import record_batch
from equitab.llm.text import BYTE_VALUE, Bite, bites, group_starts, spread
from equitab.sources.tables import read_table

LEAST_WORDS = 3
MAX_EDIT_PERCENT = 15
PARTS_PER_BLOCK = 4  # a block of four parts has at most 54 characters, which fit a 64-bit number
WIDTHS = (11, 9, 7, 5, 3, 2, 1)  # windows looked up; an item takes the widest that its parts hold
ITEMS_PER_BLOCK = 20_000
WINDOWS_AT_ONCE = 1 << 15

SEPARATES = np.ones(256, bool)
SEPARATES[0x80:] = SEPARATES[0x30:0x3A] = SEPARATES[0x61:0x7B] = SEPARATES[0x41:0x5B] = False
LEAK = "doc_id long, item_id long, edits int, item_chars int, first_word int"

# Parts and blocks are compared by 64 symbols, some of which other scripts share; whole items by characters.
N_SYMBOLS, OUTSIDE = 64, 63
ASCII_SYMBOL = np.zeros(128, np.uint8)
ASCII_SYMBOL[0x61:0x7B] = ASCII_SYMBOL[0x41:0x5B] = 1 + np.arange(26)
ASCII_SYMBOL[0x30:0x3A] = 27 + np.arange(10)
SYMBOL_VALUE = (BYTE_VALUE[:N_SYMBOLS] >> np.uint64(32)).astype(np.uint32)

# Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese.
UNSPACED = re.compile(r"[\u0E00-\u109F\u1780-\u17FF\u2E80-\uA4CF\uF900-\uFAFF\U00020000-\U0003FFFF]")


def _plain_bites(column: pa.Array) -> Iterator[Bite]:
    return bites(pc.utf8_lower(pc.fill_null(column, "")), breaks=SEPARATES)


def _joined(bite: Bite) -> tuple[np.ndarray, np.ndarray]:
    """The code points of a bite's words with one space after each, and where each word starts."""
    starts, ends = bite.words
    lengths = ends - starts + 1
    first = np.cumsum(lengths) - lengths
    data = np.append(bite.data, np.uint8(32))[spread(starts, lengths)]
    data[first + lengths - 1] = 32
    before = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), before[np.append(first, len(data))]


def _symbols(chars: np.ndarray) -> np.ndarray:
    return np.where(chars < 128, ASCII_SYMBOL[chars & 127], 37 + chars % 26).astype(np.uint8)


def _text(chars: np.ndarray) -> str:
    return chars.tobytes().decode("utf-32-le")


def _n_words(text: str) -> int:
    """Words of a text; two letters of a script that writes no spaces count as one."""
    return max(text.count(" ") + 1, len(UNSPACED.findall(text)) // 2)


def closest_end(item: bytes | str, text: bytes | str) -> tuple[int, int]:
    """The least edit distance between the item and any substring of the text, and where the first such one ends."""
    where: dict[int | str, int] = {}
    for i, char in enumerate(item):
        where[char] = where.get(char, 0) | 1 << i
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = every, 0, len(item)
    best, end = score, 0
    for at, char in enumerate(text, 1):
        equal = where.get(char, 0)
        cross = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (every & ~(cross | up)), up & cross
        score += bool(rise & top) - bool(fall & top)
        if score < best:
            best, end = score, at
        rise, fall = rise << 1 & every, fall << 1 & every
        across = equal | down
        up, down = fall | (every & ~(across | rise)), rise & across
    return best, end


def fewest_edits(item: bytes | str, text: bytes | str) -> int:
    """The least edit distance between the item and any substring of the text, bits in parallel."""
    return closest_end(item, text)[0]


def _without_one(symbols: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each place in a window, the hashes of all windows of the text without the symbol there."""
    value = SYMBOL_VALUE[symbols]
    n = len(value) - width + 1
    power = np.cumprod(np.append(np.uint32(1), np.full(width, 0x4C957F2D, np.uint32)), dtype=np.uint32)
    hashes = np.zeros(n, np.uint32)
    for i in range(1, width):
        hashes += value[i:i + n] * power[i - 1]
    yield hashes
    change = value[:-1] - value[1:]
    for i in range(width - 1):
        hashes = hashes + change[i:i + n] * power[i]
        yield hashes


class _Parts:
    """The parts of all items that are looked up at one width, by their hashes without one symbol."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, parts: np.ndarray, width: int):
        self.width = width
        windows = symbols[starts[:, None] + np.arange(width)].ravel()
        hashes = np.concatenate([h[::width] for h in _without_one(windows, width)])
        parts = np.tile(parts, width)
        order = np.lexsort((parts, hashes))
        order = order[group_starts(hashes[order], parts[order])]
        self._hashes, self._parts = hashes[order], parts[order]
        bits = min(28, max(16, math.ceil(math.log2(16 * len(order)))))
        self._shift = np.uint32(32 - bits)
        self._likely, self._likelier = np.zeros((2, 1 << bits), bool)
        self._likely[self._hashes >> self._shift] = True
        self._likelier[self._again(self._hashes)] = True

    def _again(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes ^ hashes >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> self._shift

    def places(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a part may start with at most one edit, and which."""
        if len(symbols) < self.width:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        found, hashes = [], []
        for h in _without_one(symbols, self.width):
            at = np.flatnonzero(self._likely.take(h >> self._shift, mode="clip"))
            some = h[at]
            likelier = self._likelier[self._again(some)]
            found.append(at[likelier])
            hashes.append(some[likelier])
        at, h = np.concatenate(found), np.concatenate(hashes)
        low = np.searchsorted(self._hashes, h)
        hit = self._hashes[np.minimum(low, len(self._hashes) - 1)] == h
        at, h, low = at[hit], h[hit], low[hit]
        n = np.searchsorted(self._hashes, h, "right") - low
        place = np.unique(np.repeat(at, n) << 32 | self._parts[spread(low, n)])
        return place >> 32, place & 0xFFFFFFFF


class ItemIndex:
    """Benchmark items with their parts and blocks."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        self.ids, self.texts = [], []
        rows = iter(ids)
        for bite in _plain_bites(pa.array(texts, pa.string())):
            chars, first = _joined(bite)
            for a, b in zip(bite.word_offsets[:-1], bite.word_offsets[1:]):
                row, text = next(rows), _text(chars[first[a]:max(first[a], first[b] - 1)])
                if _n_words(text) >= LEAST_WORDS:
                    self.ids.append(row)
                    self.texts.append(text)
        if not self.ids:
            return
        self.lengths = np.array([len(t) for t in self.texts])
        self.limits = MAX_EDIT_PERCENT * self.lengths // 100
        symbols = _symbols(np.frombuffer("".join(self.texts).encode("utf-32-le"), np.uint32))
        n_parts = self.limits // 2 + 1
        n_blocks = -(-n_parts // PARTS_PER_BLOCK)
        item = np.repeat(np.arange(len(self.ids)), n_parts)
        nth = spread(np.zeros(len(n_parts), np.int64), n_parts)
        self._item, self._offset = item, nth * self.lengths[item] // n_parts[item]

        owner = np.repeat(np.arange(len(self.ids)), n_blocks)
        block = spread(np.zeros(len(n_blocks), np.int64), n_blocks)
        first_part, end_part = block * n_parts[owner] // n_blocks[owner], (block + 1) * n_parts[owner] // n_blocks[owner]
        self._block = np.repeat(np.arange(len(owner)), end_part - first_part)
        self._block_start = first_part * self.lengths[owner] // n_parts[owner]
        self._block_length = end_part * self.lengths[owner] // n_parts[owner] - self._block_start
        self._block_limit = np.minimum(2 * (end_part - first_part) - 1, self.limits[owner])
        begins = np.cumsum(self.lengths) - self.lengths
        self._bits = np.zeros(len(owner) * N_SYMBOLS, np.uint64)
        of, bit = np.repeat(np.arange(len(owner)), self._block_length), spread(np.zeros(len(owner), np.int64), self._block_length)
        np.bitwise_or.at(self._bits, of * N_SYMBOLS + symbols[begins[owner][of] + self._block_start[of] + bit], np.uint64(1) << bit.astype(np.uint64))

        shortest = (self.lengths // n_parts)[item]
        self._parts, left = [], np.ones(len(item), bool)
        for width in WIDTHS:
            some = np.flatnonzero(left & (shortest >= width))
            left[some] = False
            if len(some):
                self._parts.append(_Parts(symbols, begins[item[some]] + self._offset[some], some, width))

    def _near_blocks(self, symbols: np.ndarray, at: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Whether the block around each part is there within its limit, bits in parallel."""
        block = self._block[part]
        length, limit = self._block_length[block], self._block_limit[block]
        start = at - (self._offset[part] - self._block_start[block]) - limit - 1
        row, top = block * N_SYMBOLS, (length - 1).astype(np.uint64)
        up, down = np.full(len(at), 2**64 - 1, np.uint64), np.zeros(len(at), np.uint64)
        score, one = length.copy(), np.uint64(1)
        best = score.copy()
        padded = np.append(symbols, np.uint8(OUTSIDE))
        for step in range(int((length + 2 * limit).max(initial=0)) + 2):
            place = start + step
            equal = self._bits[row + padded[np.where(place < 0, len(symbols), np.minimum(place, len(symbols)))]]
            cross = (((equal & up) + up) ^ up) | equal | down
            rise, fall = down | ~(cross | up), up & cross
            score += (rise >> top & one).astype(np.int64) - (fall >> top & one).astype(np.int64)
            np.minimum(best, score, out=best)
            rise <<= one
            up, down = fall << one | ~(cross | rise), rise & cross
        return best <= limit

    def candidates(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that may be in the text, and about where each would start."""
        items, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at, part in self._places(symbols):
            for i in range(0, len(at), WINDOWS_AT_ONCE):
                a, p = at[i:i + WINDOWS_AT_ONCE], part[i:i + WINDOWS_AT_ONCE]
                near = self._near_blocks(symbols, a, p)
                items.append(self._item[p[near]])
                starts.append(a[near] - self._offset[p[near]])
        return np.concatenate(items), np.concatenate(starts)

    def _places(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All places of parts in the text, many at a time."""
        found, waiting = [], 0
        for parts in self._parts:
            for begin in range(0, len(symbols), WINDOWS_AT_ONCE):
                at, part = parts.places(symbols[begin:begin + WINDOWS_AT_ONCE + parts.width - 1])
                found.append((begin + at, part))
                waiting += len(at)
                if waiting >= WINDOWS_AT_ONCE:
                    yield tuple(map(np.concatenate, zip(*found)))
                    found, waiting = [], 0
        if waiting:
            yield tuple(map(np.concatenate, zip(*found)))

    def leaks(self, bite: Bite) -> dict[str, np.ndarray]:
        """Document, item, edits and first word of the closest place of each item in each document."""
        chars, first = _joined(bite)
        item, start = self.candidates(_symbols(chars))
        # A part found near the edge of a document may belong to an item in either neighbour.
        edges = first[bite.word_offsets]
        reach = self.limits[item] + 1
        low = np.searchsorted(edges, np.maximum(start - reach, 0), "right") - 1
        high = np.searchsorted(edges, np.minimum(start + self.lengths[item] + reach, len(chars)), "left")
        n = high - low
        doc, item, start = spread(low, n), np.repeat(item, n), np.repeat(start, n)
        order = np.lexsort((start, item, doc))
        doc, item, start = doc[order], item[order], start[order]
        new = group_starts(doc, item) if len(doc) else np.zeros(0, bool)
        new[1:] |= np.diff(start) > self.lengths[item[1:]]
        begins = np.flatnonzero(new)
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for a, b in zip(begins.tolist(), np.append(begins[1:], len(doc)).tolist()):
            d, n = int(doc[a]), int(item[a])
            slack = int(self.limits[n]) + 1
            begin = max(int(edges[d]), int(start[a]) - slack)
            text = _text(chars[begin:min(int(edges[d + 1]), int(start[b - 1] + self.lengths[n]) + slack)])
            edits, end = closest_end(self.texts[n], text)
            if edits <= self.limits[n] and edits < found.get((d, n), (len(text) + 1, 0))[0]:
                back = closest_end(self.texts[n][::-1], text[:end][::-1])[1]
                found[d, n] = edits, int(np.searchsorted(first, begin + end - back, "right")) - 1
        rows = np.array([(d, n, e, w) for (d, n), (e, w) in found.items()], np.int64).reshape(-1, 4)
        return {"doc": rows[:, 0], "item": rows[:, 1], "edits": rows[:, 2], "first_word": rows[:, 3] - bite.word_offsets[rows[:, 0]]}


def _leaks_of_block(documents: DataFrame, index: ItemIndex) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, items = shared.value, np.array(shared.value.ids, np.int64)
        for batch in batches:
            for bite in _plain_bites(batch.column(1)):
                leaks = index.leaks(bite)
                rows = record_batch({"item_id": items[leaks["item"]], "edits": leaks["edits"], "item_chars": index.lengths[leaks["item"]],
                                     "first_word": leaks["first_word"]}, LEAK.split(", ", 1)[1])
                yield pa.record_batch([batch.column(0).take(pa.array(bite.first_row + leaks["doc"])), *rows.columns],
                                      names=["doc_id", *rows.schema.names])

    return documents.select("doc_id", "text").mapInArrow(find, LEAK)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each benchmark item that a document holds with edits to at most 15 % of its characters.

    ``benchmark`` has ``item_id`` and ``text`` and is read in blocks of 20,000 items, each of which is
    held against all documents. Returns ``doc_id``, ``item_id``, ``edits``, ``item_chars`` and
    ``first_word``. Items of fewer than three words, or of six letters in scripts without spaces, are too
    short to name a source and are passed over, as are null texts. Repeated documents each give their rows; other columns are ignored.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").dropDuplicates()
    blocks = max(1, math.ceil(items.count() / ITEMS_PER_BLOCK))
    found = documents.sparkSession.createDataFrame([], LEAK)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows])
        if index.ids:
            found = found.union(_leaks_of_block(documents, index))
    return found


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
