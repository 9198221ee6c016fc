"""Token counts under a unigram vocabulary, scored once per shared word prefix.

The most likely segmentation of a word ends in some piece, so its score follows from the scores of
the word's prefixes. The distinct words of a bite of text form a trie whose nodes are those
prefixes; each node is scored once, all nodes of a depth together, and the token count of each word
is kept where the word ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from equitab.llm.text import RangeHash, bites, mix
from equitab.llm.word_values import kept_values
from equitab.sources.tables import read_table

WORD_START = "▁"
TRIE_DEPTH = 64  # longer words are rare and scored one by one


class UnigramCounter:
    """Token counts of words under piece scores (log probabilities, or any scores that add up).

    A character that no piece covers costs ten less than the worst piece and counts as its UTF-8
    bytes, as with byte fallback.
    """

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._unknown = min(scores.values()) - 10
        self._longest = max(map(len, scores))
        by_length: dict[int, list[str]] = {}
        for piece in scores:
            by_length.setdefault(len(piece), []).append(piece)
        self._tables = {}
        for length, pieces in by_length.items():
            points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
            keys = RangeHash(mix(points)).of(np.arange(len(pieces)) * length, np.arange(1, len(pieces) + 1) * length)
            order = np.argsort(keys)
            self._tables[length] = keys[order], np.array([scores[p] for p in pieces])[order]

    def count_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token count of each word with its leading space, as one value per word."""
        counts = np.zeros(len(words), np.int64)
        short = [i for i, w in enumerate(words) if len(w) < TRIE_DEPTH]
        if short:
            counts[short] = self._count_trie([WORD_START + words[i] for i in short])
        for i, word in enumerate(words):
            if len(word) >= TRIE_DEPTH:
                counts[i] = self._count_one(WORD_START + word)
        return counts.astype(np.int32), np.ones(len(words), np.int64)

    def _count_trie(self, words: list[str]) -> np.ndarray:
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        width = np.where(points < 0x80, 1, np.where(points < 0x800, 2, np.where(points < 0x10000, 3, 4)))
        hashes = RangeHash(mix(points))
        lengths = np.array([len(w) for w in words])
        order = np.argsort(-lengths, kind="stable")
        lengths, starts = lengths[order], (np.cumsum(lengths) - lengths)[order]
        # Of each depth: the node that each word passes, and the nodes' best scores and token counts.
        nodes, best, tokens = [np.zeros(len(words), np.int64)], [np.zeros(1)], [np.zeros(1, np.int64)]
        counts = np.zeros(len(words), np.int64)
        for depth in range(1, int(lengths[0]) + 1):
            reach = int(np.searchsorted(-lengths, -depth, "right"))
            _, word, node = np.unique(hashes.of(starts[:reach], starts[:reach] + depth), return_index=True, return_inverse=True)
            ends = starts[word] + depth
            score, count = np.full(len(word), -np.inf), np.zeros(len(word), np.int64)
            single = np.zeros(len(word), bool)
            for length in sorted((n for n in self._tables if n <= depth), reverse=True):
                keys, values = self._tables[length]
                wanted = hashes.of(ends - length, ends)
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                found = keys[at] == wanted
                before = nodes[depth - length][word]
                total = np.where(found, best[depth - length][before] + values[at], -np.inf)
                better = total > score
                score, count = np.where(better, total, score), np.where(better, tokens[depth - length][before] + 1, count)
                if length == 1:
                    single = found
            before = nodes[depth - 1][word]
            total = np.where(single, -np.inf, best[depth - 1][before] + self._unknown)
            better = total > score
            score = np.where(better, total, score)
            count = np.where(better, tokens[depth - 1][before] + width[ends - 1], count)
            nodes.append(node)
            best.append(score)
            tokens.append(count)
            ending = np.flatnonzero(lengths[:reach] == depth)
            counts[ending] = count[node[ending]]
        result = np.zeros(len(words), np.int64)
        result[order] = counts
        return result

    def _count_one(self, word: str) -> int:
        best, tokens = [0.0], [0]
        for end in range(1, len(word) + 1):
            score, count = -np.inf, 0
            for length in range(min(end, self._longest), 0, -1):
                value = self._scores.get(word[end - length:end])
                cost = 1
                if value is None:
                    if length > 1:
                        continue
                    value, cost = self._unknown, len(word[end - 1].encode())
                if best[end - length] + value > score:
                    score, count = best[end - length] + value, tokens[end - length] + cost
            best.append(score)
            tokens.append(count)
        return tokens[-1]


def count_tokens(documents: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row; null and empty texts have none.

    Words are separated by ASCII white space, which itself is not counted. Repeated rows each give
    a row; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = kept_values("unigram", shared.value, lambda: UnigramCounter(shared.value).count_words)
        for batch in batches:
            for bite in bites(batch.column(1)):
                tokens, words = values.of(bite)
                total = np.concatenate([[0], np.cumsum(tokens, dtype=np.int64)])
                yield pa.record_batch([batch.column(0).slice(bite.first_row, bite.n_docs), pa.array(words, pa.int64()),
                                       pa.array(np.diff(total[bite.word_offsets]), pa.int64())],
                                      names=["doc_id", "n_words", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def piece_scores(folder: str | None = None, name: str = "piece_bpe_32k.model") -> dict[str, float]:
    """The ordinary pieces of a sentencepiece file with the file's scores."""
    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    ordinary = (i for i in range(model.get_piece_size())
                if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)))
    scores = {model.id_to_piece(i): model.get_score(i) for i in ordinary}
    # Runs of word starts cannot occur inside a word.
    return {piece: score for piece, score in scores.items() if WORD_START not in piece[1:]}


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document, for budgeting a training mixture."""
    return count_tokens(read_table(spark, root, "documents"), piece_scores())
