"""Toxic spans by a linear-chain conditional random field.

Labels mark whole documents, so tokens are labelled first: a word, or the
beginning of a word, that the toxic documents hold far more often than chance
allows marks its tokens as toxic there.  The field then learns letter n-grams of such tokens and
how labels follow each other within a sentence, which also finds words never seen in
training.  Forward and backward passes give each token's probability; a document's score is the probability that
it holds a toxic token.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import fresh, written
from tripmart.llm.sampling import bounded_sample
from tripmart.llm.words import coded_words, slices, spread, word_grams

BITS, ORDERS = 18, (4, 5)
CHAIN, HEAD = 256, 5
SLICE_BYTES = 3_000_000
SENTENCE_END = r"[.!?]\W*$"
EPOCHS, STEP, DECAY = 25, 0.4, 1e-6


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter n-grams of four and five letters that end at each letter, and each word's offset."""
    grams, starts = word_grams(words, max(ORDERS))
    each = []
    for order in ORDERS:
        part = (grams & np.uint64((1 << 12 * order) - 1)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(order)
        each.append((part ^ part >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BITS))
    return np.stack(each, axis=1).astype(np.int64), starts


def chains(offsets: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each sentence; sentences end with a document and after ``CHAIN`` tokens at the latest."""
    total = int(offsets[-1])
    first = np.zeros(total + 1, bool)
    first[offsets] = True
    first[1:] |= ends
    starts = np.flatnonzero(first[:total])
    lengths = np.diff(np.r_[starts, total])
    parts = -(-lengths // CHAIN)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + within * CHAIN
    return starts, np.minimum(np.repeat(lengths, parts) - within * CHAIN, CHAIN)


def passes(emission: np.ndarray, starts: np.ndarray, lengths: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of each token being toxic; their sum is the marginal.

    All chains advance together, the longest first, so each step is one array operation.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    forward, backward = emission.copy(), np.zeros(len(emission))
    (a, b), (c, d) = np.exp(links)
    for t in range(1, len(alive)):
        at = starts[:alive[t]] + t
        odds = np.exp(np.minimum(forward[at - 1], 500))
        forward[at] += np.log((b + d * odds) / (a + c * odds))
    for t in range(len(alive) - 1, 0, -1):
        at = starts[:alive[t]] + t
        odds = np.exp(np.minimum(emission[at] + backward[at], 500))
        backward[at - 1] = np.log((c + d * odds) / (a + b * odds))
    return forward, backward


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


@dataclass
class ToxicField:
    """Weights of hashed n-grams, a bias, and log weights of (clean, toxic) following (clean, toxic)."""

    weights: np.ndarray
    bias: float
    links: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)

    def calibrated(self, log_odds: np.ndarray, toxic: np.ndarray) -> ToxicField:
        """The field with document scores fitted to labels by a logistic curve."""
        x = np.stack([np.clip(log_odds, -20, 20), np.ones(len(log_odds))], axis=1)
        w = np.array(self.scale)
        for _ in range(25):
            p = probability(x @ w)
            bend = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
            w = w + np.clip(np.linalg.solve(bend, x.T @ (toxic - p) - 0.01 * w), -1, 1)
        return replace(self, scale=(float(w[0]), float(w[1]))) if w[0] > 0 else self

    def emissions(self, words: pa.Array) -> np.ndarray:
        if not len(words):
            return np.zeros(0)
        features, starts = word_features(words)
        return np.add.reduceat(self.weights[features].sum(axis=1), starts[:-1]) + self.bias

    @classmethod
    def fit(cls, sentences: list[list[str]], labels: list[list[int]]) -> ToxicField:
        """Maximise the likelihood of the labelled sentences by adaptive gradient steps."""
        lengths = np.array([len(s) for s in sentences], np.int64)
        starts = np.cumsum(lengths) - lengths
        coded = pa.array([w for s in sentences for w in s], pa.large_string()).dictionary_encode()
        codes, truth = coded.indices.to_numpy(), np.array([y for row in labels for y in row], float)
        features, at = word_features(coded.dictionary)
        of_word = np.repeat(np.arange(len(coded.dictionary)), np.diff(at))
        model = cls(np.zeros(1 << BITS), -3.0, np.zeros((2, 2)))
        squares, rest = np.full(1 << BITS, 1e-3), np.full(5, 1e-3)
        follows = np.ones(len(codes), bool)
        follows[starts] = False
        late = np.flatnonzero(follows)
        seen = np.bincount((2 * truth[late - 1] + truth[late]).astype(int), minlength=4)
        for _ in range(EPOCHS):
            emission = model.emissions(coded.dictionary)[codes]
            forward, backward = passes(emission, starts, lengths, model.links)
            wrong = truth - probability(forward + backward)
            per_word = np.bincount(codes, wrong, len(coded.dictionary))
            slope = np.bincount(features.ravel(), np.repeat(per_word[of_word], len(ORDERS)), 1 << BITS) - DECAY * len(codes) * model.weights
            squares += slope**2
            model.weights += STEP * slope / np.sqrt(squares)
            ahead = emission[late] + backward[late]
            joint = np.stack([np.zeros(len(late)), ahead, forward[late - 1], forward[late - 1] + ahead]) + model.links.reshape(4, 1)
            joint = np.exp(joint - joint.max(axis=0))
            slopes = np.r_[seen - (joint / joint.sum(axis=0)).sum(axis=1), wrong.sum()]
            rest += slopes**2
            moved = STEP * slopes / np.sqrt(rest)
            model.links, model.bias = model.links + moved[:4].reshape(2, 2), model.bias + moved[4]
        return model


def units(word: str) -> tuple[str, ...]:
    """A lower-cased word without punctuation and, if it is long, its first letters."""
    bare = re.split(r"[\W_]", re.sub(r"^[\W_]+", "", word.lower()), maxsplit=1)[0]
    return (bare, bare[:HEAD] + "*") if len(bare) > HEAD else (bare,) if bare else ()


def count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents, and toxic documents, of each slice each unit occurs."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            offsets, codes, words = coded_words(part.column("text"))
            per_word = [units(w) for w in words.to_pylist()]
            coded = pa.array([u for each in per_word for u in each], pa.string()).dictionary_encode()
            numbers, names = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
            if not len(names):
                continue
            sizes = np.array([len(u) for u in per_word])
            rows = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            found = numbers[spread(sizes[codes], (np.cumsum(sizes) - sizes)[codes])].astype(np.int64)
            pairs = np.unique(np.repeat(rows, sizes[codes]) * len(names) + found)
            toxic = part.column("toxic").to_numpy()[pairs // len(names)]
            yield pa.RecordBatch.from_arrays(
                [names, pa.array(np.bincount(pairs % len(names), toxic, len(names)).astype(np.int64)),
                 pa.array(np.bincount(pairs % len(names), minlength=len(names)))], names=["unit", "toxic", "documents"])


def toxic_markers(rows: DataFrame) -> set[str]:
    """Words and word beginnings whose share of toxic documents can't be chance.

    A marker's documents are at least nine tenths toxic, and so many that among all words less than
    one in twenty would look so by accident.
    """
    counted = rows.agg(F.avg("toxic"), F.count("*")).first()
    if not counted[0] or counted[0] >= 1:
        return set()
    counts = (
        rows.select("toxic", "text").mapInArrow(count_units, "unit string, toxic long, documents long")
        .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
    ).where("toxic >= 0.9 * documents and toxic >= 2").toArrow()
    least = math.log(200 * max(counts.num_rows, 1)) / -math.log(counted[0])
    return set(counts.filter(pc.greater_equal(counts["toxic"], least))["unit"].to_pylist())


def sketch(words: Column) -> Column:
    """The least hash of three words in a row: near copies mostly share it, other texts don't.

    A word that many copies of one toxic text repeat would otherwise look toxic.
    """
    at = lambda i: F.coalesce(F.get(words, i), F.lit(""))
    return F.array_min(F.transform(words, lambda w, i: F.xxhash64(w, at(i + 1), at(i + 2))))


def fit_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic", most_documents: int = 30_000, most_sentences: int = 40_000) -> ToxicField | None:
    """Learn from rows with a text and a 0/1 label; None if they show no toxic words.

    Near copies count once.  Reads about ``most_documents`` whole texts at most, and of these as many sentences
    with toxic words and as many without as ``most_sentences`` allows.
    """
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{toxic}`").cast("int").alias("toxic"))
    rows = rows.where("text is not null and toxic in (0, 1)")
    rows = written(bounded_sample(rows, F.col("text"), most_documents).withColumn("words", F.split("text", " "))
                   .withColumn("sketch", sketch(F.col("words"))).dropDuplicates(["sketch", "toxic"]).select("text", "toxic"), "toxicity")
    markers = toxic_markers(rows)
    if not markers:
        return None
    tagged = tagged_sentences(rows, markers, most_sentences)
    chosen = [tagged.where(F.col("toxic") == bad).orderBy("priority").limit(most_sentences // 2).select("words", "labels").toArrow() for bad in (0, 1)]
    both = pa.concat_tables(chosen)
    model = ToxicField.fit(both["words"].to_pylist(), both["labels"].to_pylist())
    judged = tag_toxicity(bounded_sample(rows, F.col("text"), most_documents // 5), model, keep=["toxic"]).select("toxic", "log_odds").toArrow()
    return model.calibrated(judged["log_odds"].to_numpy(), judged["toxic"].to_numpy())


def tagged_sentences(rows: DataFrame, markers: set[str], most: int) -> DataFrame:
    """Sentences with a marked token of toxic documents, and a random choice from clean ones.

    Each slice of texts gives ``most`` clean sentences at most; ``priority`` is random.
    """
    shared = rows.sparkSession.sparkContext.broadcast(markers)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                offsets, codes, words = coded_words(part.column("text"))
                if not len(words):
                    continue
                named = np.array(words.to_pylist(), object)
                flags = np.array([not shared.value.isdisjoint(units(w)) for w in named], np.int32)[codes]
                ends = pc.match_substring_regex(words, SENTENCE_END).to_numpy(zero_copy_only=False)
                starts, lengths = chains(offsets, ends[codes])
                toxic = part.column("toxic").to_numpy()[np.searchsorted(offsets, starts, side="right") - 1]
                priority = np.random.default_rng(len(codes)).random(len(starts))
                clean = np.flatnonzero(toxic == 0)
                chosen = np.r_[clean[np.argsort(priority[clean])[:most]], np.flatnonzero((toxic == 1) & (np.maximum.reduceat(flags, starts) == 1))]
                runs = [slice(a, a + n) for a, n in zip(starts[chosen], lengths[chosen])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(toxic[chosen].astype(np.int32)), pa.array(priority[chosen]),
                     pa.array([named[codes[r]] for r in runs], pa.list_(pa.string())),
                     pa.array([flags[r] * bad for r, bad in zip(runs, toxic[chosen])], pa.list_(pa.int32()))],
                    names=["toxic", "priority", "words", "labels"])

    return rows.select("toxic", "text").mapInArrow(cut, "toxic int, priority double, words array<string>, labels array<int>")


def tag_toxicity(docs: DataFrame, model: ToxicField | None, text: str = "text", keep: list[str] | None = None, threshold: float = 0.5) -> DataFrame:
    """One row per input row: the kept columns, toxicity, log_odds and spans.

    ``toxicity`` is between 0 and 1, from ``log_odds``, those of the likeliest toxic token; ``spans`` lists start and end (in characters) of
    the tokens whose own probability reaches ``threshold``.  Null and empty texts, and all texts
    without a model, get 0 and no span.  Kept columns must not have the names of the new ones.
    """
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    (body,) = fresh(docs.select(*keep), "text_to_tag")
    chosen = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias(body))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, body, SLICE_BYTES):
                log_odds, spans = score_texts(shared.value, part.column(body), threshold)
                a, b = shared.value.scale if shared.value else (1, 0)
                scores = np.where(np.isneginf(log_odds), 0, probability(a * np.clip(log_odds, -20, 20) + b))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(scores), pa.array(np.maximum(log_odds, -500)), pa.array(spans, pa.list_(span))],
                    names=[*part.schema.names[:-1], "toxicity", "log_odds", "spans"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(tag, f"{schema}{', ' if schema else ''}toxicity double, log_odds double, spans array<struct<start: int, end: int>>")


def score_texts(model: ToxicField | None, texts: pa.Array, threshold: float) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Log-odds of each text's likeliest toxic token, and its toxic spans."""
    offsets, codes, words = coded_words(texts)
    scores, spans = np.full(len(texts), -np.inf), [[] for _ in range(len(texts))]
    if model is None or not len(words):
        return scores, spans
    ends = pc.match_substring_regex(words, SENTENCE_END).to_numpy(zero_copy_only=False)
    starts, lengths = chains(offsets, ends[codes])
    forward, backward = passes(model.emissions(words)[codes], starts, lengths, model.links)
    log_odds = forward + backward
    full = offsets[:-1] < offsets[1:]
    scores[full] = np.maximum.reduceat(log_odds, offsets[:-1][full])
    toxic = np.flatnonzero(log_odds >= math.log(threshold / (1 - threshold)))
    for row in np.unique(np.searchsorted(offsets, toxic, side="right") - 1):
        mine = set((toxic[(toxic >= offsets[row]) & (toxic < offsets[row + 1])] - offsets[row]).tolist())
        spans[row] = [m.span() for i, m in enumerate(re.finditer(r"[^ \t-\r]+", texts[int(row)].as_py())) if i in mine]
    return scores, spans
