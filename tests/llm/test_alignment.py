"""Token groups of two tokenizers against a plain walk over whole texts."""

import os
from collections import Counter

import numpy as np
import pytest

from equitab.llm import alignment
from tests.llm.rows import table, texts

# Made-up text with control strings, rare white space, runs of spaces and the sign that stands for a space.
ODD = {900: "a  b \n c\td  \n\n  x <|endoftext|> <s> é中 🎉 '  's don't", 901: "x ▁y", 902: "  ", 903: " a \xa0 b\xa0\n c 　 d\x00 e\x85 f ",
       904: "\n\nword\r\n", 905: "  x", 906: "1,234.50 $$$ aaaa" * 40}


def expected(rows):
    pair = alignment.TokenizerPair(*(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    found, counts = {}, Counter()
    for key, text in rows.items():
        a = pair._a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair._b.encode(text) if text else []
        joined = [b"".join(t[i] for i in ids) for t, ids in ((pair._a_bytes, a), (pair._b_bytes, b))]
        if not text or joined != [(" " + text).encode()] * 2:
            found[key] = [], [], [], []
            continue
        a_ends = {int(e): i + 1 for i, e in enumerate(np.cumsum(pair.a_sizes[a]))}
        b_ends = {int(e): i + 1 for i, e in enumerate(np.cumsum(pair.b_sizes[b]))}
        cuts = [(0, 0)] + [(a_ends[e], b_ends[e]) for e in sorted(a_ends.keys() & b_ends.keys())]
        groups = [(a[i:k], b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:])]
        links = [(x[-1], y[-1]) for x, y in groups]
        counts.update(links)
        found[key] = a, b, groups, links
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return {key: (len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
                  ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups))
            for key, (a, b, groups, links) in found.items()}


def test_groups_equal_a_plain_walk(spark):
    rows = texts(3) | ODD
    folder = os.environ["TOKENIZER_DIR"]
    got = alignment.align_tokens(table(spark, rows), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:] == want[r.doc_id], rows[r.doc_id]


def test_no_documents(spark):
    folder = os.environ["TOKENIZER_DIR"]
    assert alignment.align_tokens(table(spark, {1: "a"}).limit(0), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).collect() == []


@pytest.mark.parametrize("work", [1, 2, 7, 1000])
def test_pieces_of_the_merge_find_every_shared_end(work):
    draw = np.random.default_rng(work)
    for _ in range(20):
        a, b = (np.unique(draw.integers(0, 60, draw.integers(0, 40))) for _ in range(2))
        at_a, at_b = alignment.shared_ends(a, b, work)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
        from_a, from_b = alignment.divide_merge(a, b, work)
        assert (np.diff(from_a + from_b)[:-1] == work).all()
