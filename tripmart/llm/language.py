"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over the letters of words.
All models share one sorted array of hashed n-grams per order, with a column of
probabilities per language.  A text belongs to the language with the lowest
cross-entropy per letter; it is rejected if that is higher than nearly all the
language's own training texts reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import fresh
from tripmart.llm.sampling import bounded_sample
from tripmart.llm.words import coded_words, row_sums, slices, word_grams

ORDER, DISCOUNT = 5, 0.75
UNKNOWN = "und"


def lower_bits(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint64((1 << 12 * order) - 1)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the wanted hashes in a sorted array, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """Per order: sorted n-grams with probabilities, sorted contexts with back-off weights."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    limits: np.ndarray | None = None

    @classmethod
    def fit(cls, languages: list[str], keys: np.ndarray, counts: np.ndarray) -> LanguageModels:
        """``keys``: sorted n-grams of the highest order; ``counts``: one column per language."""
        levels = {ORDER: (keys, counts)}
        for order in range(ORDER - 1, 0, -1):
            above, seen = levels[order + 1]
            own, place = np.unique(lower_bits(above, order), return_inverse=True)
            # A shorter n-gram counts the different letters seen before it, not its occurrences.
            continued = np.stack([np.bincount(place, seen[:, k] > 0, len(own)) for k in range(len(languages))], axis=1)
            levels[order] = own, continued
        models = cls(languages)
        for order in range(1, ORDER + 1):
            own, seen = levels[order]
            heads, place = np.unique(own >> np.uint64(12), return_inverse=True)
            totals = np.stack([np.bincount(place, column, len(heads)) for column in seen.T], axis=1)
            kinds = np.stack([np.bincount(place, column > 0, len(heads)) for column in seen.T], axis=1)
            rest = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1.0)
            if order == 1:
                lower = np.full(seen.shape, 1 / (len(own) + 1))
            else:
                lower = models.grams[-1][1][find(models.grams[-1][0], lower_bits(own, order - 1))[0]]
            share = np.maximum(seen - DISCOUNT, 0) / np.maximum(totals, 1)[place]
            models.grams.append((own, share + rest[place] * lower))
            models.contexts.append((heads, rest))
        return models

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Natural log of each n-gram's last letter given the ones before it, per language."""
        out = np.zeros((len(grams), len(self.languages)))
        left, weight = np.arange(len(grams)), np.ones((len(grams), len(self.languages)))
        for order in range(ORDER, 0, -1):
            own = lower_bits(grams[left], order)
            at, there = find(self.grams[order - 1][0], own)
            out[left[there]] = np.log(weight[there] * self.grams[order - 1][1][at[there]])
            left, weight, own = left[~there], weight[~there], own[~there]
            if not len(left):
                return out
            at, there = find(self.contexts[order - 1][0], own >> np.uint64(12))
            weight[there] *= self.contexts[order - 1][1][at[there]]
        out[left] = np.log(weight / (len(self.grams[0][0]) + 1))
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's cross-entropy per letter and language, and its number of letters."""
        offsets, codes, words = coded_words(texts)
        if not len(words):
            return np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        grams, starts = word_grams(words, ORDER)
        letters = row_sums((lower_bits(grams, 1) > 0).astype(float), starts)
        costs = row_sums(-self.log_probabilities(grams), starts)
        costs[letters == 0] = 0
        n = row_sums(letters[codes], offsets)
        return row_sums(costs[codes], offsets) / np.maximum(n, 1)[:, None], n


def count_grams(docs: DataFrame) -> DataFrame:
    """Occurrences of each n-gram in each language of a frame (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                offsets, codes, words = coded_words(part.column("text"))
                if not len(words):
                    continue
                grams, starts = word_grams(words, ORDER)
                of_word = np.repeat(np.arange(len(words)), np.diff(starts))
                langs = part.column("lang").dictionary_encode()
                of_token = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(offsets))
                for k, lang in enumerate(langs.dictionary.to_pylist()):
                    times = np.bincount(codes[of_token == k], minlength=len(words))
                    own, place = np.unique(grams, return_inverse=True)
                    total = np.bincount(place, times[of_word], len(own))
                    own, total = own[total > 0], total[total > 0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(own), pa.string()), pa.array(own.astype(np.int64)), pa.array(total.astype(np.int64))],
                        names=["lang", "gram", "times"])

    return docs.mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", most_documents: int = 40_000) -> LanguageModels | None:
    """Models of all languages in the labelled rows; None if no row has both text and language.

    Learns from about ``most_documents`` whole texts at most, which bounds the models' size.
    """
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).where("text is not null and lang is not null")
    sample = bounded_sample(rows, F.col("text"), most_documents)
    counted = count_grams(sample).toArrow()
    if not counted.num_rows:
        return None
    languages = sorted(pc.unique(counted["lang"]).to_pylist())
    keys, place = np.unique(counted["gram"].to_numpy().astype(np.uint64), return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    counts[place, pc.index_in(counted["lang"], pa.array(languages)).to_numpy()] = counted["times"].to_numpy()
    models = LanguageModels.fit(languages, keys, counts)
    own = identify_languages(bounded_sample(sample, F.col("text"), most_documents // 10), models, keep=["lang"])
    usual = {r[0]: r[1] for r in own.where("language = lang").groupBy("lang").agg(F.percentile_approx("entropy", 0.995)).collect()}
    models.limits = np.array([1.1 * usual.get(name, np.inf) for name in languages])
    return models


def identify_languages(docs: DataFrame, models: LanguageModels | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per input row: the kept columns, language, score, entropy and rejected.

    ``language`` is the likeliest one, ``und`` for a text that is null or has no
    letter (then score 0, entropy null, rejected true) or if there is no model.
    ``score`` is its posterior probability; ``rejected`` marks texts unlike any
    language known.  Kept columns must not have the names of the new ones.
    """
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    (body,) = fresh(docs.select(*keep), "text_to_identify")
    chosen = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias(body))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch, body):
                size = part.num_rows
                best, score, entropy, far = [UNKNOWN] * size, np.zeros(size), np.full(size, np.nan), np.ones(size, bool)
                if known is not None:
                    costs, letters = known.entropies(part.column(body))
                    first = costs.argmin(axis=1)
                    least = costs[np.arange(size), first]
                    odds = np.exp(-(costs - least[:, None]) * np.minimum(letters, 200)[:, None])
                    some = letters > 0
                    best = [known.languages[k] if s else UNKNOWN for k, s in zip(first, some)]
                    score, entropy = np.where(some, 1 / odds.sum(axis=1), 0), np.where(some, least, np.nan)
                    far = ~some if known.limits is None else ~some | (least > known.limits[first])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(best, pa.string()), pa.array(score), pa.array(entropy, mask=np.isnan(entropy)), pa.array(far)],
                    names=[*part.schema.names[:-1], "language", "score", "entropy", "rejected"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(identify, f"{schema}{', ' if schema else ''}language string, score double, entropy double, rejected boolean")
