"""Tokenizer alignment against tokens of whole texts, compared one by one."""

import os
import random
import tracemalloc
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripmart.llm import alignment
from tripmart.llm.alignment import ByteLevel, Pieces, Sparse, align_tokenizers, spaced_words, weigh_links

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
BYTE_LEVEL = Tokenizer.from_file(A)
BYTE_LEVEL.encode_special_tokens = True
PARTS = [" ", "  ", "\n", " \n  ", "\t", " ", " ", "　", "a", "the", "'s", "</s>", "<|endoftext|>", "<0x41>", "é", "日本",
         "😀", "123", "...", "\r", "\x00", "\x85", "ﬁ", "Word", "ß"]


@pytest.fixture(scope="module")
def sides():
    return ByteLevel(A), Pieces(B)


def whole(text, sides):
    """Tokens with their ends by encoding the text in one piece; none if either side alters it."""
    if not text:
        return [], []
    ids = BYTE_LEVEL.encode(f" {text}", add_special_tokens=False).ids, sides[1].model.encode(text)
    parts = [[side.entries[i] for i in own] for side, own in zip(sides, ids)]
    if any(b"".join(p) != f" {text}".encode() for p in parts):
        return [], []
    return tuple(list(zip(own, accumulate(map(len, p)))) for own, p in zip(ids, parts))


def written_groups(a, b):
    common = sorted({end for _, end in a} & {end for _, end in b})
    inside = lambda side, low, high: ",".join(str(i) for i, end in side if low < end <= high)
    return ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *common], common))


@pytest.mark.parametrize("frequent", [1 / 2_000_000, 0.01, 2.0])
def test_against_whole_texts(spark, sides, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    draw = random.Random(5)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(1, 12))) for _ in range(400)]
    texts += [None, "", "x▁y", "word " * 5000, "x" * 3000]
    docs = spark.createDataFrame([(i % 300, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, aligned_row string")
    aligned = align_tokenizers(docs, A, B)
    weighed = weigh_links(aligned, len(sides[1].entries)).collect()
    assert len(weighed) == len(texts)
    tokens = {t: whole(t, sides) for t in texts}
    links = {t: [(i, dict((e, j) for j, e in b)[end]) for i, end in a if end in {e for _, e in b}] for t, (a, b) in tokens.items()}
    counts = Counter(pair for t in texts for pair in links[t])
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    for row in weighed:
        a, b = tokens[row.text]
        own = links[row.text]
        assert (row.n_a, row.n_b, row.n_groups, row.groups, row.aligned_row) == (len(a), len(b), len(own), written_groups(a, b), "kept")
        assert (row.n_best, row.count_sum) == (sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own))


def test_words_of_a_slice():
    texts = pa.array(["ab", "", None, "cd  é f", "", " g"]).slice(1)
    offsets, words = spaced_words(texts)
    assert offsets.tolist() == [0, 0, 0, 3, 3, 4]
    assert words.to_pylist() == [" cd", "  é", " f", "  g"]


def test_products_of_sparse_matrices():
    draw = np.random.default_rng(1)
    left, right = (draw.integers(0, 3, shape) * (draw.random(shape) < 0.3) for shape in ((7, 9), (5, 9)))
    sparse = lambda m: Sparse(np.r_[0, np.cumsum((m != 0).sum(axis=1))], np.nonzero(m)[1], m[m != 0], m.shape[1])
    product = sparse(left).times(sparse(right).turned())
    dense = np.zeros((7, 5), int)
    dense[product.rows(), product.columns] = product.values
    assert (dense == left @ right.T).all()


def test_empty_table(spark, sides):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert weigh_links(align_tokenizers(docs, A, B), len(sides[1].entries)).collect() == []


def test_many_words_take_little_more_memory_than_few():
    # Made-up words; numpy reports what its arrays take.
    aligner, peaks = alignment.Aligner(A, B), []
    for count in (20_000, 80_000):
        words = pa.array([f" w{i * 7919}x" for i in range(count)], pa.large_string())
        tracemalloc.start()
        aligner.align(words)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 2 * peaks[0]
