"""Remove passages that occur earlier in the corpus.

Every string of ``LENGTH`` bytes has an anchor: the least hash among its short
substrings.  Equal strings have equal anchors, so passages only need comparing with those that share
an anchor.  A passage found whole elsewhere is settled by its hash; those that agree on the
anchor only are indexed together, many anchors to a task, by a
run-length compressed Burrows-Wheeler transform that tells which strings repeat.
Where very many differ, as at the edges of a passage that many documents share, each string is
settled by its own hash, so that no task has to hold them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.frames import out_of_the_way, written
from tripmart.llm.runindex import RunIndex
from tripmart.llm.words import joined_bytes, slices, spread

LENGTH, ANCHOR = 100, 24
#: Passages indexed together, so that the arrays stay in the processor's cache.
INDEX_BYTES = 250_000
#: Hashing takes about a hundred times the memory of the text it works on.
SLICE_BYTES = 700_000
#: An anchor is crowded if one in ``SAMPLED`` stretches of text holds ``CROWD`` differing passages of it.
SAMPLED, SAMPLED_BYTES, CROWD = 50, 65_536, 20
BASE = 0x9E3779B97F4A7C15
PLACE = ["id_missing", "id", "row"]


def rolling_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, built by doubling."""
    codes = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) ^ np.uint64(BASE)
    power, part, width, out, done = BASE, codes[text], 1, None, 0
    while True:
        if length & width:
            size = max(len(part) - done, 0)
            out = part if out is None else out[:size] * np.uint64(power) + part[done:]
            done += width
        if done == length:
            return out
        part = part[:-width] * np.uint64(power) + part[width:]
        power, width = power * power % 2**64, width * 2


def anchored_passages(text: np.ndarray, offsets: np.ndarray, crowded: np.ndarray = np.zeros(0, np.uint64)) -> dict[str, np.ndarray]:
    """Runs of strings with one anchor: document, start of the first string, how many start there, two hashes.

    Nothing if no string lies within one document.  Long texts are worked on in stretches, which
    bounds memory; a run that crosses their border becomes two.  Each string of a ``crowded`` anchor
    becomes a run with an anchor of its own.
    """
    found = []
    for begin in range(0, len(text) - LENGTH + 1, SLICE_BYTES):
        stretch = text[begin:begin + SLICE_BYTES + LENGTH - 1]
        runs = stretch_passages(stretch, np.clip(offsets - begin, 0, len(stretch)), crowded)
        found.append({**runs, "start": runs["start"] + begin - offsets[runs["doc"]]})
    if not any(len(runs["doc"]) for runs in found):
        return {}
    return {name: np.concatenate([runs[name] for runs in found]) for name in found[0]}


def stretch_passages(text: np.ndarray, offsets: np.ndarray, crowded: np.ndarray) -> dict[str, np.ndarray]:
    """The runs of a text of less than 16 MiB; they start at places in the whole text."""
    size = len(text) - LENGTH + 1
    hashes = rolling_hashes(text, ANCHOR)
    mixed = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    # The position in the low bits makes the leftmost of equal hashes the least.
    least, width, reach = mixed & ~np.uint64(0xFFFFFF) | np.arange(len(mixed), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
    while width * 2 <= reach:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:size], least[reach - width:reach - width + size])
    anchor = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:size]
    inside = np.arange(size) + LENGTH <= offsets[doc + 1]
    first = np.flatnonzero(inside & np.r_[True, (anchor[1:] != anchor[:-1]) | ~inside[:-1] | (doc[1:] != doc[:-1])])
    ends = np.flatnonzero(inside & np.r_[(anchor[1:] != anchor[:-1]) | ~inside[1:] | (doc[1:] != doc[:-1]), True])
    strings, key = rolling_hashes(text, LENGTH), hashes[anchor[first]]
    split = np.isin(key, crowded)
    if split.any():
        counts = np.where(split, ends - first + 1, 1)
        split, key, first, ends = np.repeat(split, counts), np.repeat(key, counts), spread(counts, first), np.repeat(ends, counts)
        ends = np.where(split, first, ends)
        key = np.where(split, key * np.uint64(BASE) ^ strings[first], key)
    whole = (strings[first] * np.uint64(BASE) ^ strings[ends]) + (ends - first).astype(np.uint64)
    return {"doc": doc[first], "start": first, "strings": ends - first + 1, "anchor": key, "whole": whole}


def settled(found: dict[str, np.ndarray], place: np.ndarray) -> dict[str, np.ndarray]:
    """Mark what is known to repeat from this slice alone: all but the first of equal runs.

    ``place`` orders the documents.  Such runs join into long ranges that need no comparing, so a passage
    which many documents share gives each slice only one run to compare further.
    """
    order = np.lexsort((found["start"], place[found["doc"]], found["whole"]))
    again = np.zeros(len(order), bool)
    again[order[1:]] = found["whole"][order[1:]] == found["whole"][order[:-1]]
    doc, start, end = merged(found["doc"][again], found["start"][again], (found["start"] + found["strings"])[again])
    spread_out = (doc + 1).astype(np.uint64) * found["whole"][0] + start.astype(np.uint64)
    new = {"doc": doc, "start": start, "strings": end - start, "anchor": spread_out, "whole": spread_out, "settled": np.ones(len(doc), bool)}
    old = {**found, "settled": np.zeros(len(order), bool)}
    return {name: np.concatenate([old[name][~again], new[name]]) for name in new}


def merged(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The union of byte ranges within each row, touching ones joined."""
    order = np.lexsort((starts, rows))
    rows, starts, ends = rows[order], starts[order], ends[order]
    if not len(rows):
        return rows, starts, ends
    shift = np.unique(rows, return_inverse=True)[1] * (int(ends.max()) + 2)
    reach = np.maximum.accumulate(ends + shift)
    new = np.r_[True, starts[1:] + shift[1:] > reach[:-1]]
    return rows[new], starts[new], (reach - shift)[np.r_[np.flatnonzero(new)[1:] - 1, len(rows) - 1]]


def crowded_anchors(rows: DataFrame, text: str) -> np.ndarray:
    """Anchors that more differing passages share than one task should hold, found in a sample of the texts."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = anchored_passages(*joined_bytes(part.column("text")))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(found[c].view(np.int64)) for c in ("anchor", "whole")], names=["anchor", "whole"])

    stretches = F.sequence(F.lit(0), (F.length("text") / SAMPLED_BYTES).cast("int"))
    sample = (
        rows.select("row", F.col(f"`{text}`").cast("binary").alias("text"))
        .select("text", F.explode(F.filter(stretches, lambda k: F.pmod(F.xxhash64("row", k), F.lit(SAMPLED)) == 0)).alias("stretch"))
        .select(F.expr(f"substring(text, stretch * {SAMPLED_BYTES} + 1, {SAMPLED_BYTES})").alias("text"))
    )
    runs = sample.mapInArrow(find, "anchor long, whole long").distinct().groupBy("anchor").count()
    return np.array([r["anchor"] for r in runs.where(F.col("count") >= CROWD).select("anchor").collect()], np.int64).view(np.uint64)


def placed_passages(rows: DataFrame, id: str, text: str) -> DataFrame:
    """Passages (row, start, strings, anchor) that occur ``again`` or need comparing with others of their anchor."""
    place = placed_text(id, text)
    crowded = crowded_anchors(rows, text)
    columns = "id_missing boolean, id long, row long, start int, strings int, anchor long, whole long, settled boolean"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = anchored_passages(*joined_bytes(part.column("text")), crowded)
                if found:
                    found = settled(found, np.argsort(pc.sort_indices(part, [(c, "ascending") for c in PLACE]).to_numpy()))
                    doc = pa.array(found["doc"])
                    yield pa.RecordBatch.from_arrays(
                        [part.column(c).take(doc) for c in PLACE] + [pa.array(found["start"].astype(np.int32)), pa.array(found["strings"].astype(np.int32)),
                         pa.array(found["anchor"].view(np.int64)), pa.array(found["whole"].view(np.int64)), pa.array(found["settled"])],
                        names=[*PLACE, "start", "strings", "anchor", "whole", "settled"])

    order = [F.col(c) for c in (*PLACE, "start")]
    of_anchor = Window.partitionBy("anchor")
    return (
        rows.select(*place).mapInArrow(find, columns).repartition("anchor")
        .withColumn("turn", F.row_number().over(Window.partitionBy("anchor", "whole").orderBy(*order)))
        .withColumn("alone", F.min("whole").over(of_anchor) == F.max("whole").over(of_anchor))
        .withColumn("again", F.col("settled") | (F.col("turn") > 1)).where("again or not alone").drop("whole", "alone", "settled", "turn")
    )


def placed_text(id: str, text: str) -> list[Column | str]:
    """What orders the rows, and their text."""
    return [F.col(f"`{id}`").isNull().alias("id_missing"), F.col(f"`{id}`").cast("long").alias("id"), "row", F.col(f"`{text}`").alias("text")]


def repeated_ranges(rows: DataFrame, id: str, text: str) -> DataFrame:
    """Byte ranges (row, start, end) of the rows' texts that occur earlier."""
    place, order = placed_text(id, text), [F.col(c) for c in (*PLACE, "start")]
    placed = written(placed_passages(rows, id, text), "passages")
    again = placed.where("again").select("row", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))
    wanted = placed.where("not again").groupBy("row").agg(F.collect_list(F.struct("start", "strings", "anchor")).alias("passages"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                text, offsets = joined_bytes(part.column("text"))
                lists = part.column("passages")
                passages, sizes = lists.flatten(), np.diff(lists.offsets.to_numpy())
                doc = np.repeat(np.arange(part.num_rows), sizes)
                starts = offsets[doc] + passages.field("start").to_numpy()
                lengths = passages.field("strings").to_numpy().astype(np.int64) + LENGTH - 1
                bounds = np.r_[0, np.cumsum(lengths)].astype(np.int64)
                bodies = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(text[spread(lengths, starts)])])
                yield pa.RecordBatch.from_arrays(
                    [part.column(c).take(pa.array(doc)) for c in PLACE] + [passages.field("start"), passages.field("anchor"), bodies.cast(pa.binary())],
                    names=[*PLACE, "start", "anchor", "body"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += batch.column("body").nbytes
            if held >= INDEX_BYTES:
                table = pa.Table.from_batches(waiting)
                anchors = table["anchor"].to_numpy()
                # Passages of the last anchor may go on in the next batch.
                whole = int(np.searchsorted(anchors, anchors[-1]))
                if whole:
                    yield from map(repeats_of, anchor_groups(table.slice(0, whole)))
                    table = table.slice(whole)
                waiting, held = table.to_batches(), table["body"].nbytes
        if waiting:
            yield from map(repeats_of, anchor_groups(pa.Table.from_batches(waiting)))

    bodies = rows.join(wanted, "row").select(*place, "passages").mapInArrow(cut, "id_missing boolean, id long, row long, start int, anchor long, body binary")
    partial = bodies.repartition("anchor").sortWithinPartitions("anchor", *order).mapInArrow(index, "row long, start int, end int")
    return again.union(partial)


def anchor_groups(table: pa.Table) -> Iterator[pa.Table]:
    """The table, sorted by anchor, in parts of about ``INDEX_BYTES``; an anchor's passages stay together."""
    anchors = table["anchor"].to_numpy()
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    before = np.r_[0, np.cumsum(pc.binary_length(table["body"]).to_numpy(), dtype=np.int64)][first]
    cuts = first[np.r_[True, np.diff(before // INDEX_BYTES) > 0]]
    for start, end in zip(cuts, [*cuts[1:], table.num_rows]):
        yield table.slice(start, end - start)


def repeats_of(table: pa.Table) -> pa.RecordBatch:
    """Ranges of the passages' strings that begin earlier in the table."""
    bodies = table["body"].combine_chunks()
    lengths = pc.binary_length(bodies).to_numpy().astype(np.int64)
    bounds = np.cumsum(lengths + 1) - lengths - 1
    text = np.frombuffer(b"\0".join(b.as_buffer() for b in bodies) + b"\0", np.uint8)
    passage = np.repeat(np.arange(len(lengths)), lengths + 1)
    # Texts may hold the byte between passages too, so strings across a border must not count.
    inside = np.arange(len(text)) + LENGTH <= (bounds + lengths)[passage]
    at = np.flatnonzero(RunIndex(text).repeats(LENGTH, bounds, inside) & inside)
    start = at - bounds[passage[at]] + table["start"].to_numpy()[passage[at]]
    rows, starts, ends = merged(table["row"].to_numpy()[passage[at]], start, start + LENGTH)
    return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))], names=["row", "start", "end"])


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """All input rows with n_bytes, n_removed, spans, kept_text and kept_sha256 (input columns of these names are replaced).

    Removes each byte of the UTF-8 text that a string of 100 bytes covers which also
    begins earlier: in a row with a smaller id, or before it in the same text.
    Rows that share an id count in the order they are read; a null id comes last.  Null texts count as empty.
    ``spans`` lists start and end of the removed runs.  ``kept_sha256`` is a digest of all
    bytes left, ``kept_text`` the characters left whole.
    """
    added = ["n_bytes", "n_removed", "spans", "kept_text", "kept_sha256"]
    docs = docs.drop(*added)
    aside = out_of_the_way(docs, "row", "ranges", "passages")
    docs, id, text = docs.withColumnsRenamed(aside), aside.get(id, id), aside.get(text, text)
    # Both joins below read the rows through the same filter, so Spark shuffles the texts once for both.
    rows = written(docs.withColumn("row", F.monotonically_increasing_id()), "texts").where("row is not null")
    ranges = repeated_ranges(rows, id, text).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    kept = docs.columns

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                sizes, removed, spans, left, hashed = [], [], [], [], []
                for own, found in zip(part.column(text), part.column("ranges").to_pylist()):
                    data = own.as_buffer().to_pybytes() if own.is_valid else b""
                    pairs = np.array([(r["start"], r["end"]) for r in found or []], np.int64).reshape(-1, 2)
                    _, starts, ends = merged(np.zeros(len(pairs), np.int64), pairs[:, 0], pairs[:, 1])
                    cuts = list(zip(starts.tolist(), ends.tolist()))
                    rest = b"".join(data[a:b] for a, b in zip([0, *(e for _, e in cuts)], [*(s for s, _ in cuts), len(data)]))
                    sizes.append(len(data))
                    removed.append(len(data) - len(rest))
                    spans.append([{"start": a, "end": b} for a, b in cuts])
                    left.append(rest.decode("utf-8", "ignore"))
                    hashed.append(hashlib.sha256(rest).hexdigest())
                span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span), pa.array(left, pa.string()), pa.array(hashed)],
                    names=[*kept, *added])

    joined = rows.join(ranges, "row", "left")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields),
                        "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept_text string, kept_sha256 string"])
    return joined.select(*[F.col(f"`{c}`") for c in kept], "ranges").mapInArrow(strip, schema).withColumnsRenamed({new: old for old, new in aside.items()})
