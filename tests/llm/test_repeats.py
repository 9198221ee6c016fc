"""Repeated strings and passages against a plain scan in document order."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from equitab.llm.repeats import runs_of
from equitab.llm.substrings import remove_repeated_passages
from equitab.llm.suffixes import remove_repeated_strings, sort_suffixes
from tests.llm.rows import WORD, table, texts


def kept_items(sequences: dict[int, list], width: int) -> dict[int, list]:
    seen, kept = set(), {}
    for key in sorted(sequences):
        items, gone = sequences[key], set()
        for i in range(len(items) - width + 1):
            window = tuple(items[i:i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        kept[key] = [x for i, x in enumerate(items) if i not in gone]
    return kept


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages(spark, seed):
    rows = texts(seed)
    result = remove_repeated_passages(table(spark, rows))
    assert result.columns == ["doc_id", "text", "lang", "found", "rest", "repeats"]
    expected = kept_items({k: WORD.findall(t or "") for k, t in rows.items()}, 20)
    for row in result.collect():
        assert WORD.findall(row.text or "") == expected[row.doc_id]
        assert row.repeats.n_words - row.repeats.n_removed == len(expected[row.doc_id])
        assert (row.found, row.rest) == (row.doc_id, "r")
        if not row.repeats.n_removed:
            assert row.text == rows[row.doc_id]


def test_factors_name_equal_earlier_text(spark):
    rows = texts(3)
    words = {k: WORD.findall(t or "") for k, t in rows.items()}
    factors = [(r.doc_id, f) for r in remove_repeated_passages(table(spark, rows)).collect() for f in r.repeats.factors]
    assert factors
    for doc, f in factors:
        assert (f.source_doc, f.source_start) < (doc, f.start)
        assert words[doc][f.start:f.start + f.length] == words[f.source_doc][f.source_start:f.source_start + f.length]


@pytest.mark.parametrize("width, gram", [(100, 32), (12, 5)])
def test_repeated_strings(spark, width, gram):
    rows = texts(4)
    expected = kept_items({k: list((t or "").encode()) for k, t in rows.items()}, width)
    got = {r.doc_id: r for r in remove_repeated_strings(table(spark, rows), width, gram).collect()}
    assert {k: list(r.kept) for k, r in got.items()} == expected
    assert all(sum(s.end - s.start for s in r.spans) == r.n_bytes - len(r.kept) for r in got.values())


def test_repeated_rows_and_empty_tables(spark):
    rows = table(spark, {k: t for k, t in texts(5).items() if k in (8, 9)})
    once = {(r.doc_id, r.text) for r in remove_repeated_passages(rows).collect()}
    twice = remove_repeated_passages(rows.union(rows)).collect()
    assert len(twice) == 4 and {(r.doc_id, r.text) for r in twice} == once
    none = rows.where("doc_id < 0")
    assert remove_repeated_passages(none).count() == remove_repeated_strings(none).count() == 0
    unkeyed = rows.withColumn("doc_id", F.lit(None).cast("long"))
    assert {r.text for r in remove_repeated_passages(unkeyed).collect()} == {r.text for r in rows.collect()}


def test_runs_are_keyed_by_short_hashes():
    values = np.random.default_rng(1).integers(0, 1 << 62, 5_000).astype(np.uint64)
    runs = runs_of(np.tile(values, 2), np.array([0, 5_000, 10_000]), 100, 32)
    half = len(runs.n) // 2
    assert runs.n[:half].sum() == 4_901 and half > 50
    assert len(np.unique(runs.anchor)) == len(np.unique(runs.context)) == half
    assert (runs.anchor[:half] == runs.anchor[half:]).all() and (runs.context[:half] == runs.context[half:]).all()
    assert not (runs.anchor & np.uint64((1 << 24) - 1)).any()


def test_suffix_order():
    random = np.random.default_rng(3)
    data = np.concatenate([np.tile(random.integers(97, 99, 70, np.uint8), 6), random.integers(97, 99, 200, np.uint8)])
    starts = np.arange(len(data) - 60)
    group = (starts % 2).astype(np.int64)
    order, label = sort_suffixes(data, starts, group, 60)
    keys = [(group[i], data[i:i + 60].tobytes()) for i in order]
    assert keys == sorted(keys)
    assert [a == b for a, b in zip(keys, keys[1:])] == (label[1:] == label[:-1]).tolist()
