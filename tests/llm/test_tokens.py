"""Token ids, counts and packed files against the tokenizers library."""

import os
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from equitab.llm import bpe, packing, token_counts
from equitab.llm.text import bites
from equitab.llm.word_values import WordValues
from tests.llm.rows import table, texts

# Made-up text with contractions, control strings, joined signs and rare white space.
ODD = {900: "It's DON'T <|endoftext|>x <|END Σας ΑΣ É é 1²3 ...!? ab c \x00 a\x00 aaaa" + "a" * 500, 901: "🎉中文 ǅ ß​x"}


@pytest.fixture(scope="module")
def rows():
    return texts(8) | ODD


def test_round_trip_equals_the_library(spark, rows):
    vocabulary = bpe.vocabulary_text()
    library = Tokenizer.from_str(vocabulary)
    for r in bpe.bpe_round_trip(table(spark, rows), vocabulary).collect():
        ids = library.encode(rows[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_packed_corpus_reads_back(spark, rows):
    vocabulary = bpe.vocabulary_text()
    library = Tokenizer.from_str(vocabulary)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "packed")
    packing.write_packed(table(spark, rows), path, lambda: WordValues(packing.library_encoder(vocabulary)), 2, 17)
    start = 0
    digests = {r.doc_id: r for r in packing.packed_digests(packing.read_packed(spark, path)).collect()}
    for key in sorted(rows):
        n = len(library.encode(rows[key] or "", add_special_tokens=False).ids) + 1
        assert (digests[key].start, digests[key].n_tokens) == (start, n)
        start += n


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_any_range_unpacks(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 333)
    packed = packing.pack(ids, bits)
    for a, b in ((0, 333), (5, 6), (100, 291), (7, 7)):
        assert (packing.unpack(packed, bits, a, b) == ids[a:b]).all()


def test_unigram_counts_equal_the_library(spark, rows):
    scores = token_counts.piece_scores()
    pieces = [("<unk>", 0.0)] + [(f"<0x{i:02X}>", min(scores.values())) for i in range(256)] + list(scores.items())
    library = Tokenizer(models.Unigram(pieces, 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    for r in token_counts.count_tokens(table(spark, rows), scores).collect():
        words = (rows[r.doc_id] or "").translate({i: " " for i in range(9, 14)}).split(" ")
        assert r.n_tokens == sum(len(library.encode(w).ids) for w in words if w)


@pytest.mark.parametrize("max_words", [1, 3, 100])
def test_word_memory_starts_afresh_without_changing_results(max_words):
    def letters(words):
        return np.array([ord(c) for w in words for c in w], np.int32), np.array([len(w) for w in words])

    memory = WordValues(letters, max_words)
    for text in ("one two", "two six ten one two four five", "five", "a b c d e f g a", "", "g one"):
        values, sizes = memory.of(next(bites(pa.array([text]))))
        assert bytes(values.tolist()).decode() == text.replace(" ", "") and sizes.tolist() == [len(values)]
