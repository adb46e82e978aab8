"""Cases in which an exact result is easy to miss."""

import numpy as np
import pytest

from tripmart.llm.neighbours import nearest
from tripmart.llm.packing import Limits, Piece, packed
from tripmart.llm.passages import remove_repeats
from tripmart.llm.topk import top_k

VECTORS = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("length", [3.0, 40.0])
def test_top_k_of_long_vectors(spark, length):
    known = np.random.default_rng(7).normal(size=(400, 6)) * length
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(known)], VECTORS)
    whole = np.floor(known * 256)
    got = {}
    for r in top_k(frame, "id % 50 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(0, 400, 50):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:5]
        assert got[q] == [(i, -s) for s, i in order]


def test_equally_near_vectors_go_by_id(spark):
    ids = np.random.default_rng(1).permutation(200).tolist()
    rows = [(i, [float(1 << i % 20) * (i % 3 + 1), 0.0, 0.0]) for i in ids] + [(1000 + i, [1.0, float(i), 1.0]) for i in range(100)]
    found = nearest(spark.createDataFrame(rows, VECTORS), "id in (0, 100)").orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(0, i) for i in (1, 2, 3, 4, 5)] + [(100, i) for i in (0, 1, 2, 3, 4)]


def test_zero_bytes_between_passages_are_no_repeats(spark):
    rng = np.random.default_rng(4)
    draw = lambda n: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz "), n))
    common, left, right = draw(150), draw(60), draw(60)
    # A passage ends with ``left``, the next one begins with ``right``: joined by a zero byte they look like the last text.
    texts = [common + left, right + common, draw(90) + left + "\0" + right + common, draw(50) + left + "\0" + right + draw(50)]
    got = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    seen = set()
    for row, text in zip(got, texts):
        removed = set()
        for start in range(len(text) - 99):
            string = text[start:start + 100]
            removed |= set(range(start, start + 100)) if string in seen else set()
            seen.add(string)
        assert row["n_removed"] == len(removed)


@pytest.mark.parametrize("tokens", [1, 3, 12, 17])
def test_short_documents_leave_no_padding(tokens):
    sequences = list(packed((Piece(i, np.arange(tokens), 0, tokens) for i in range(5000)), Limits()))
    sizes = np.array([sum(len(p.ids) for p in s) for s in sequences])
    assert sizes.sum() == 5000 * tokens
    assert (np.bitwise_and(sizes, sizes - 1) == 0).all() and max(map(len, sequences)) <= 256
    placed = {}
    for s in sequences:
        for p in s:
            placed.setdefault(p.doc, []).append((p.start, p.start + len(p.ids)))
    for parts in placed.values():
        parts.sort()
        assert parts[0][0] == 0 and parts[-1][1] == tokens and all(a[1] == b[0] for a, b in zip(parts, parts[1:]))
