"""Periodic runs against a search over all periods."""

import random

import numpy as np
from hypothesis import given, settings, strategies as st

from tripmart.llm.periodic import mark_periodic_runs, word_runs


def all_runs(words):
    """Every stretch of equal words a fixed distance apart, by trying all distances."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end > at and end - at + period >= max(12, 2 * period):
                found.setdefault((at - period, end), period)
            at = end + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def check(texts):
    codes = np.array([w for words in texts for w in words], np.int32)
    bounds = np.r_[0, np.cumsum([len(words) for words in texts], dtype=np.int64)]
    expected = sorted((s + at, e + at, p) for at, words in zip(bounds.tolist(), texts) for s, e, p in all_runs(words))
    assert [tuple(r) for r in word_runs(codes, bounds).tolist()] == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), max_size=4))
def test_runs_of_few_words(texts):
    check(texts)


def test_repeated_stretches():
    draw = random.Random(2)
    for _ in range(200):
        texts = []
        for _ in range(3):
            words = [draw.randrange(9) for _ in range(draw.randint(1, 80))]
            at, period = draw.randrange(len(words)), draw.randint(1, 20)
            texts.append(words[:at] + words[at:at + period] * draw.randint(1, 7) + words[at:])
        check(texts)


def test_one_word_repeated_very_often():
    runs = word_runs(np.zeros(100_000, np.int32), np.array([0, 40_000, 100_000]))
    assert runs.tolist() == [[0, 40_000, 1], [40_000, 100_000, 1]]


def test_rows_and_odd_texts(spark):
    song = " ".join(["la", "li", "lo"] * 5)
    rows = [(1, f"so  {song}\n end", "x"), (2, None, "x"), (3, "", "x"), (4, " \t", "x"), (4, "a b", None), (None, song, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = mark_periodic_runs(docs, keep=["doc_id", "runs"]).collect()
    assert [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) for r in found] == [
        (1, 17, [(1, 15, 3)], "so la li lo end"), (2, 0, [], None), (3, 0, [], ""), (4, 0, [], ""), (4, 2, [], "a b"), (None, 15, [(0, 15, 3)], "la li lo")]
    assert mark_periodic_runs(docs.where("false")).columns == ["doc_id", "text", "n_words", "runs", "collapsed_text"]
    assert mark_periodic_runs(docs.where("false")).count() == 0
