"""How the tokens of two tokenizers lie over the same text.

Both tokenizers end a token wherever a word ends before a space, so each distinct word
is aligned once and texts put together the results of their words.  A sparse matrix for each tokenizer says which
bytes each token covers; their product holds how many bytes two tokens share.  A second product, of tokens and the
groups between common ends, links all tokens of a group.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripmart.llm.frames import fresh, written
from tripmart.llm.words import joined, slices, spread

SLICE_BYTES = 2_000_000
#: A pair with at least this share of all links counts as frequent; so there are two million frequent pairs at most.
FREQUENT = 1 / 2_000_000
#: Distinct words aligned at a time; their tokens take many times the memory of the words.
WORDS = 8192


@dataclass
class Sparse:
    """A sparse matrix in compressed rows."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def ranges(cls, lengths: np.ndarray) -> Sparse:
        """Row i holds ones in the next ``lengths[i]`` columns."""
        total = int(lengths.sum())
        return cls(np.r_[0, np.cumsum(lengths)], np.arange(total), np.ones(total, np.int64), total)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def turned(self) -> Sparse:
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns, minlength=self.width)
        return Sparse(np.r_[0, np.cumsum(counts)], self.rows()[order], self.values[order], len(self.offsets) - 1)

    def times(self, other: Sparse) -> Sparse:
        """Row by row: each row adds up those rows of the other matrix that its entries name."""
        sizes = np.diff(other.offsets)[self.columns]
        found = spread(sizes, other.offsets[:-1][self.columns])
        keys = np.repeat(self.rows(), sizes) * other.width + other.columns[found]
        values = np.repeat(self.values, sizes) * other.values[found]
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        counts = np.bincount(keys[first] // other.width, minlength=len(self.offsets) - 1)
        return Sparse(np.r_[0, np.cumsum(counts)], keys[first] % other.width, np.add.reduceat(values, first) if len(first) else values, other.width)


class ByteLevel:
    """A byte-level tokenizer file whose ids follow the order of its merges; special tokens in a text are ordinary text."""

    #: The split into words that comes with such vocabularies.
    WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted(set(range(256)) - set(shown))
        #: Such vocabularies write each byte as one visible character.
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {token["content"] for token in content.get("added_tokens", [])}
        ranks = {bytes(map(byte_of.__getitem__, entry)): i for entry, i in content["model"]["vocab"].items() if entry not in special}
        self.entries = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            self.entries[i] = entry
        self.encoding = tiktoken.Encoding("byte level", pat_str=self.WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[list[int]]:
        return list(map(self.encoding.encode_ordinary, words))


class Pieces:
    """A piece tokenizer file, which puts a space before each text and writes spaces as U+2581."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.entries = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)]
        self.space = self.model.piece_to_id("▁")

    def encode(self, words: list[str]) -> list[list[int]]:
        ids = self.model.encode([w[1:] for w in words], num_threads=1)
        return [own or [self.space] for own in ids]


def spaced_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Each text after a space, cut before every space that follows a visible character; null and empty texts hold none.

    Returns each text's offset and the words, which all begin with a space.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(part for t, size in zip(texts, sizes) if size for part in (b" ", t.as_buffer())), np.uint8)
    sizes += sizes > 0
    bounds = np.r_[0, np.cumsum(sizes)]
    before, second = np.r_[np.uint8(0), data[:-1]], np.r_[np.zeros(2, np.uint8), data[:-2]][:len(data)]
    # White space beyond ASCII ends in one of these byte pairs; a few other characters do too, and stay joined.
    visible = (before > 32) & ((before < 128) | ~np.isin(second, [0xC2, 0x80, 0x81, 0x9A]))
    first = (data == 32) & visible
    first[bounds[:-1][sizes > 0]] = True
    starts = np.flatnonzero(first)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.r_[starts, len(data)].astype(np.int64)), pa.py_buffer(data))
    return np.searchsorted(starts, bounds), words.dictionary_encode()


@dataclass
class Aligned:
    """The alignment of many words: per word its counts, groups as text and the links whose ends agree."""

    counts: np.ndarray
    groups: pa.Array
    link_offsets: np.ndarray
    links: np.ndarray
    sound: np.ndarray


class Aligner:
    COUNTS = ("n_a", "n_b", "n_groups", "n_overlaps", "n_grouped")

    def __init__(self, a: str, b: str):
        self.sides = ByteLevel(a), Pieces(b)
        self.entries = [pa.array(s.entries, pa.large_binary()) for s in self.sides]
        most = max(map(len, self.entries))
        self.written = pa.array([f"{i}{mark}" for mark in ("", ",", "|", ";") for i in range(most)], pa.large_string())
        self.most = most

    def align(self, words: pa.Array) -> Aligned:
        parts = [self.align_part(words.slice(i, WORDS)) for i in range(0, max(len(words), 1), WORDS)]
        counts = np.concatenate([p.counts for p in parts], axis=1)
        return Aligned(
            counts, pa.concat_arrays([p.groups for p in parts]), np.r_[0, np.cumsum(counts[2])],
            np.concatenate([p.links for p in parts]), np.concatenate([p.sound for p in parts]))

    def align_part(self, words: pa.Array) -> Aligned:
        named = words.to_pylist()
        encoded = [side.encode(named) for side in self.sides]
        sizes = [np.fromiter(map(len, ids), np.int64, len(named)) for ids in encoded]
        ids = [np.fromiter(chain.from_iterable(ids), np.int64, int(n.sum())) for ids, n in zip(encoded, sizes)]
        # Words whose tokens don't give back their bytes keep none.
        sound = np.ones(len(named), bool)
        for entries, own, n in zip(self.entries, ids, sizes):
            given = joined(entries.take(pa.array(own)), np.r_[0, np.cumsum(n)])
            sound &= pc.equal(given, words.cast(pa.large_binary())).to_numpy(zero_copy_only=False)
        ids = [own[np.repeat(sound, n)] for own, n in zip(ids, sizes)]
        sizes = [n * sound for n in sizes]
        lengths = [pc.binary_length(entries).to_numpy()[own].astype(np.int64) for entries, own in zip(self.entries, ids)]
        ends = [np.cumsum(n) for n in lengths]

        overlaps = Sparse.ranges(lengths[0]).times(Sparse.ranges(lengths[1]).turned())
        left, right = overlaps.rows(), overlaps.columns
        common = np.intersect1d(*ends, assume_unique=True)
        inside = [np.searchsorted(common, e) for e in ends]
        in_group = [Sparse(np.arange(len(g) + 1), g, np.ones(len(g), np.int64), len(common)) for g in inside]
        grouped = in_group[0].times(in_group[1].turned())

        word = [np.repeat(np.arange(len(named)), n) for n in sizes]
        together = ends[0][left] == ends[1][right]
        links = ids[0][left[together]] * len(self.entries[1]) + ids[1][right[together]]
        per_word = lambda rows: np.bincount(rows, minlength=len(named))
        counts = np.stack([*sizes, per_word(word[0][left[together]]), per_word(word[0][left]), per_word(word[0][grouped.rows()])])

        # All tokens by group, those of the first tokenizer first; what follows each one is its separator.
        group, side, own = np.concatenate(inside), np.repeat([0, 1], [len(x) for x in inside]), np.concatenate(word)
        order = np.lexsort((side, group))
        group, side, own = group[order], side[order], own[order]
        mark = np.where(group[1:] != group[:-1], 3, np.where(side[1:] != side[:-1], 2, 1))
        mark = np.r_[np.where(own[1:] != own[:-1], 0, mark), np.zeros(min(len(own), 1), np.int64)]
        shown = self.written.take(pa.array(np.concatenate(ids)[order] + mark * self.most))
        at = np.r_[0, np.cumsum(sizes[0] + sizes[1])]
        groups = joined(shown, at)
        return Aligned(counts, groups, np.r_[0, np.cumsum(counts[2])], links, sound)


def align_tokenizers(docs: DataFrame, a: str, b: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per input row: the kept columns, n_a, n_b, n_groups, n_overlaps, n_grouped, groups and links.

    ``a`` is the file of a byte-level tokenizer, which reads each text after a space, and ``b`` that of a piece tokenizer, which adds
    this space itself.  Where a token of both ends, a group ends.  ``groups`` lists the ids of each
    group as ``a1,a2|b1;a3|b2``.  ``links`` has a number for each pair of tokens that end together: the id of ``a`` times the
    number of entries of ``b``, plus the id of ``b``.  ``n_overlaps`` counts the pairs that share a
    byte, ``n_grouped`` those that share a group.  Null and empty texts, and texts that either tokenizer alters, have
    zeros, an empty string and no links.  Kept columns with new names are replaced.
    """
    new = (*Aligner.COUNTS, "groups", "links")
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    (body,) = fresh(docs.select(*[F.col(f"`{c}`") for c in keep]), "text_to_align")
    chosen = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias(body))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a, b)
        for batch in batches:
            for part in slices(batch, body, SLICE_BYTES):
                offsets, words = spaced_words(part.column(body))
                found, codes = aligner.align(words.dictionary), words.indices.to_numpy()
                broken = np.r_[0, np.cumsum(~found.sound[codes])]
                whole = broken[offsets[1:]] == broken[offsets[:-1]]
                codes = codes[np.repeat(whole, np.diff(offsets))]
                offsets = np.r_[0, np.cumsum(np.diff(offsets) * whole)]
                sums = np.c_[np.zeros(5, np.int64), np.cumsum(found.counts[:, codes], axis=1)]
                counts = sums[:, offsets[1:]] - sums[:, offsets[:-1]]
                groups = joined(found.groups.take(pa.array(codes)), offsets, ";")
                links = found.links[spread(found.counts[2][codes], found.link_offsets[codes])]
                at = np.r_[0, np.cumsum(counts[2])].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *map(pa.array, counts), groups.cast(pa.string()), pa.ListArray.from_arrays(pa.array(at), pa.array(links))],
                    names=[*part.schema.names[:-1], *new])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1]]
    schema += [f"{c} long" for c in Aligner.COUNTS] + ["groups string", "links array<long>"]
    return chosen.mapInArrow(align, ", ".join(schema))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often the whole corpus holds each link: rows (link, count)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(batch.column(0).flatten())
            yield pa.RecordBatch.from_arrays(found.flatten(), names=["link", "count"])

    return aligned.select("links").mapInArrow(count, "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))


def weigh_links(aligned: DataFrame, entries_b: int) -> DataFrame:
    """The rows with n_best and count_sum instead of their links.

    ``count_sum`` adds up how often the corpus holds each link of a row.  ``n_best`` counts the
    links that are the most frequent, or as frequent as it, of all with the same id of ``b``.  Each
    task holds the counts of frequent links, of which there are two million at most; the other links are joined.
    """
    row, = fresh(aligned, "aligned_row")
    rows = written(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned")
    counts = written(link_counts(rows), "link_counts")
    of_b = F.pmod("link", F.lit(entries_b)).alias("b")
    highest = counts.groupBy(of_b).agg(F.max("count").alias("highest"))
    weights = written(counts.withColumn("b", F.pmod("link", F.lit(entries_b))).join(F.broadcast(highest), "b")
                      .select("link", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")), "link_weights")
    least = (weights.agg(F.sum("count")).first()[0] or 0) * FREQUENT
    frequent = weights.where(F.col("count") >= least).toArrow().sort_by("link")
    shared = rows.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("link", "count", "best")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per row the sums over its frequent links, then one row for each kind of its other links."""
        known, count, best = shared.value
        for batch in batches:
            lists = batch.column("links")
            links, sizes = lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
            found = known[at] == links if len(known) else np.zeros(len(links), bool)
            sums = []
            for values in (best, count):
                total = np.r_[0, np.cumsum(np.where(found, values[at], 0) if len(known) else np.zeros(len(links), np.int64))]
                ends = np.r_[0, np.cumsum(sizes)]
                sums.append(total[ends[1:]] - total[ends[:-1]])
            numbers = batch.column(row).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.nulls(len(sizes), pa.int64()), pa.array(sums[0]), pa.array(sums[1])], names=names)
            rest = np.flatnonzero(~found)
            yield pa.RecordBatch.from_arrays([pa.array(numbers[owner[rest]]), pa.array(links[rest]), *[pa.nulls(len(rest), pa.int64())] * 2], names=names)

    names = [row, "link", "n_best", "count_sum"]
    parts = rows.select(row, "links").mapInArrow(weigh, f"`{row}` long, link long, n_best long, count_sum long")
    parts = written(parts, "weighed")
    rare = (
        parts.where("link is not null").groupBy(row, "link").agg(F.count("*").alias("times"))
        .join(weights, "link").select(row, "link", (F.col("times") * F.col("best")).alias("n_best"), (F.col("times") * F.col("count")).alias("count_sum"))
    )
    sums = parts.where("link is null").unionByName(rare).groupBy(row).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("links", "n_best", "count_sum").join(sums, row).drop(row)
