"""Stretches of text that repeat with a fixed period, found on a grammar of the words.

Re-Pair joins frequent pairs of neighbouring symbols again and again until every text
is one symbol; each symbol then stands for a stretch of words that may occur at many
places.  A periodic run lies across the middle of the smallest symbol that holds it.  So
runs are sought once per symbol, across its middle only, and copied to every place where
the symbol occurs; pieces of one run found in several symbols are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import fresh
from tripmart.llm.words import coded_words, joined, slices, spread

#: Shortest run in words.
LEAST = 12
SLICE_BYTES = 2_000_000
PRIMES = (2147483647, 2147483629)
NEAR = 6


@dataclass
class Rules:
    """The symbols made in one round: where each occurs, and one example of each."""

    starts: np.ndarray
    symbols: np.ndarray
    examples: np.ndarray

    @property
    def count(self) -> int:
        return len(self.examples)


def pair_up(codes: np.ndarray, bounds: np.ndarray) -> Iterator[Rules]:
    """Join pairs of symbols, the most frequent first, until each text is one symbol.

    Every round joins all pairs that are more frequent than the pairs they overlap
    with.  An example is a row (start, middle, end) of word numbers.
    """
    symbols, count = codes.astype(np.int64), int(codes.max(initial=0)) + 1
    edges = np.arange(len(codes) + 1)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    while True:
        inner = np.flatnonzero(texts[:-1] == texts[1:])
        if not len(inner):
            return
        pairs = pa.array(symbols[inner] * count + symbols[inner + 1]).dictionary_encode()
        kinds, number = pairs.indices.to_numpy(), len(pairs.dictionary)
        # Equal counts are ordered by a mixed number, so that no long chain of pairs waits for its neighbours.
        ties = np.arange(number, dtype=np.uint64) * np.uint64(2654435761) & np.uint64(0xFFFFFFFF)
        ranks = np.bincount(kinds, minlength=number) << 32 | ties.astype(np.int64)
        rank = np.full(len(symbols) + 1, -1)
        rank[inner + 1] = ranks[kinds]
        own, place = rank[1:], np.arange(len(symbols))
        # A repeated symbol makes equal pairs side by side: every second one is joined.
        first = np.maximum.accumulate(np.where(own != rank[:-1], place, 0))
        chosen = np.flatnonzero((own >= 0) & (own >= rank[:-1]) & (own >= np.r_[own[1:], -1]) & ((place - first) % 2 == 0))
        kind = np.zeros(len(symbols), np.int64)
        kind[inner] = kinds
        used, where, made = np.unique(kind[chosen], return_index=True, return_inverse=True)
        at = chosen[where]
        yield Rules(edges[chosen], made, np.stack([edges[at], edges[at + 1], edges[at + 2]], axis=1))
        symbols[chosen] = count + made
        count += len(used)
        symbols, texts, edges = (np.delete(x, chosen + 1) for x in (symbols, texts, edges))


class Comparison:
    """How far a stretch of words equals the words a given distance before it."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.sums, self.powers = codes, [], []
        draws = np.random.default_rng(len(codes))
        for prime in PRIMES:
            base, values = int(draws.integers(1 << 20, prime)), draws.integers(1, prime, int(codes.max(initial=0)) + 1)
            powers = np.ones(1, np.int64)
            while len(powers) <= len(codes):
                powers = np.r_[powers, powers * (int(powers[-1]) * base % prime) % prime]
            terms = values[codes] * powers[:len(codes)] % prime
            self.sums.append(np.r_[0, np.cumsum(terms)] % prime)
            self.powers.append(powers)

    def equal(self, low: np.ndarray, high: np.ndarray, period: np.ndarray) -> np.ndarray:
        same = np.ones(len(low), bool)
        for prime, sums, powers in zip(PRIMES, self.sums, self.powers):
            late, early = (sums[high] - sums[low]) % prime, (sums[high - period] - sums[low - period]) % prime
            same &= late == early * powers[period] % prime
        return same

    def reach(self, at: np.ndarray, period: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on (step 1), or before it (step -1), equal those one period earlier."""
        low, high = np.zeros(len(at), np.int64), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            ends = (at, at + half) if step > 0 else (at - half, at)
            same = self.equal(*ends, period)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def crossing_runs(rules: Rules, words: Comparison, order: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs across the middle of each rule's example, as rows (start, end, period), and their rules.

    A run holds a whole period on one side of the middle.  So its period is the distance from the
    first word on the right to an equal word on the left, or from the last word on the left to an equal word on the right.
    """
    codes, total = words.codes, len(words.codes)
    large = np.flatnonzero(rules.examples[:, 2] - rules.examples[:, 0] >= LEAST)
    start, middle, end = rules.examples[large].T
    half = (end - start) // 2
    seeds = []
    for word, low, high, right in (
        (codes[middle], np.maximum(start, middle - half), middle, False),
        (codes[middle - 1], middle, np.minimum(end, middle + half), True),
    ):
        first = np.searchsorted(keys, word * total + low)
        found = np.maximum(np.searchsorted(keys, word * total + high) - first, 0)
        rule = np.repeat(np.arange(len(large)), found)
        other = order[spread(found, first)]
        seeds.append((rule, other, other - middle[rule] + 1) if right else (rule, middle[rule], middle[rule] - other))
    rule, at, period = (np.concatenate(x) for x in zip(*seeds))
    keep = 2 * period <= (end - start)[rule]
    rule, at, period = rule[keep], at[keep], period[keep]

    # A run repeats at least six words; most seeds differ sooner.
    reached = np.ones(len(at), np.int64)
    for step in (1, -1):
        alive = np.arange(len(at))
        for far in range(1, NEAR):
            there = at[alive] + step * far
            inside = (there < end[rule[alive]]) & (there >= (start[rule] + period)[alive])
            alive = alive[inside]
            alive = alive[codes[there[inside]] == codes[there[inside] - period[alive]]]
            reached[alive] += 1
    keep = reached >= NEAR
    rule, at, period = rule[keep], at[keep], period[keep]
    high = at + words.reach(at, period, end[rule] - at, 1)
    low = at - words.reach(at, period, at - start[rule] - period, -1) - period
    keep = high - low >= np.maximum(LEAST, 2 * period)
    rule, runs = rule[keep], np.stack([low, high, period], axis=1)[keep]
    by_rule = np.argsort(rule, kind="stable")
    return runs[by_rule], large[rule[by_rule]]


def merged(runs: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) joined where the same period goes on; of equal stretches the smallest period."""
    if not len(runs):
        return runs
    start, end, period = runs[np.lexsort((runs[:, 0], runs[:, 2]))].T
    far = int(end.max()) + 1
    reach = np.maximum.accumulate(period * far + end) - period * far
    new = np.r_[True, (period[1:] != period[:-1]) | (start[1:] > reach[:-1] - period[1:])]
    first = np.flatnonzero(new)
    start, period, end = start[first], period[first], np.maximum.reduceat(end, first)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    own = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])]
    return np.stack([start, end, period], axis=1)[own]


def word_runs(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All periodic runs in texts of word codes, as rows (start, end, period) of word numbers, sorted."""
    if not len(codes):
        return np.zeros((0, 3), np.int64)
    codes = codes.astype(np.int64)
    words, order = Comparison(codes), np.argsort(codes, kind="stable")
    keys, found = codes[order] * len(codes) + order, []
    for rules in pair_up(codes, bounds):
        runs, rule = crossing_runs(rules, words, order, keys)
        if not len(runs):
            continue
        runs = runs - rules.examples[rule, :1] * [1, 1, 0]
        counts = np.bincount(rule, minlength=rules.count)
        places = np.flatnonzero(counts[rules.symbols])
        copies, first = counts[rules.symbols[places]], (np.cumsum(counts) - counts)[rules.symbols[places]]
        found.append(runs[spread(copies, first)] + np.repeat(rules.starts[places], copies)[:, None] * [1, 1, 0])
        if sum(map(len, found)) > len(codes):
            found = [merged(np.concatenate(found))]
    return merged(np.concatenate(found)) if found else np.zeros((0, 3), np.int64)


def mark_periodic_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per input row: the kept columns, n_words, runs and collapsed_text (which replace columns of these names).

    Words are runs between ASCII white space.  A run is a longest stretch of at least 12 words that repeats
    its first ``period`` words, at least twice in all; ``runs`` holds start (word number from 0), length and period, by start
    and period.  ``collapsed_text`` joins the words by single spaces and leaves out those that only repeat the
    first period of a run.  A null text has no words and a null collapsed text.
    """
    new = ("n_words", "runs", "collapsed_text")
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    (body,) = fresh(docs.select(*[F.col(f"`{c}`") for c in keep]), "text_to_search")
    chosen = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias(body))
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, body, SLICE_BYTES):
                texts = part.column(body)
                offsets, codes, words = coded_words(texts)
                runs = word_runs(codes, offsets)
                owner = np.searchsorted(offsets, runs[:, 0], side="right") - 1
                rows = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                start, end, period = runs.T
                shown = pa.StructArray.from_arrays([pa.array(x) for x in (start - offsets[owner], end - start, period)], fields=list(kind))
                depth = np.zeros(len(codes) + 1, np.int64)
                np.add.at(depth, start + period, 1)
                np.add.at(depth, end, -1)
                left = np.cumsum(depth[:-1]) == 0
                kept = joined(words.take(pa.array(codes[left])), np.r_[0, np.cumsum(left)][offsets], " ")
                collapsed = pc.if_else(pc.is_valid(texts), kept.cast(pa.string()), None)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(rows), shown), collapsed],
                    names=[*part.schema.names[:-1], *new])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1]]
    schema += ["n_words long", "runs array<struct<start: long, length: long, period: long>>", "collapsed_text string"]
    return chosen.mapInArrow(mark, ", ".join(schema))
