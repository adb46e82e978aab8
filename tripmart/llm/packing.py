"""Pack tokenized documents into training sequences by vector bin packing.

Each piece of text has a size in three dimensions: tokens, segments and
loss-bearing tokens, and a sequence has a limit on each.  The next piece for a
sequence is the one whose size vector has the largest dot product with the room
that is left; when none fits, the largest piece is cut to fill the sequence.

Every task packs the documents of its own partition in windows, so nothing is
shuffled and memory stays bounded.  What remains at the end of a partition is
cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import coded_words, slices, spread

WINDOW = 64
CACHED_WORDS = 1_000_000
SLICE_BYTES = 2_000_000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


@dataclass
class Piece:
    """A run of one document's ids; the first ``prompt`` of them bear no loss."""

    doc: object
    ids: np.ndarray
    start: int
    doc_tokens: int
    prompt: int = 0

    def size(self) -> tuple[int, int, int]:
        return len(self.ids), 1, len(self.ids) - self.prompt

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head = Piece(self.doc, self.ids[:length], self.start, self.doc_tokens, min(self.prompt, length))
        return head, Piece(self.doc, self.ids[length:], self.start + length, self.doc_tokens, max(0, self.prompt - length))


class Encoder:
    """Token ids of texts by a lower-casing byte-level tokenizer that never joins text across white space.

    Plain words, which are Latin letters and then perhaps punctuation, go straight
    to the tokenizer's model; its normalizer and splitter see only the others.
    """

    PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,;:!?]*)")

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted(set(range(256)) - set(shown))
        #: Byte-level vocabularies write each byte as one visible character.
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.reset()

    def reset(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = array("I"), array("q", [0])

    def one(self, word: str) -> list[int]:
        plain = self.PLAIN.fullmatch(word)
        if not plain:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        tokenize = self.tokenizer.model.tokenize
        letters = plain[1].lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.letters)
        return [t.id for part in (letters, plain[2]) if part for t in tokenize(part)]

    def learn(self, words: list[str]) -> np.ndarray:
        """The number of each word; new ones are encoded and kept, up to a bound on memory."""
        if len(self.known) > CACHED_WORDS:
            self.reset()
        for word in words:
            if word not in self.known:
                self.known[word] = len(self.known)
                self.ids.extend(self.one(word))
                self.starts.append(len(self.ids))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's ids, closed by the end id."""
        offsets, codes, words = coded_words(texts)
        numbers = self.learn(words.to_pylist())
        ids, starts = np.array(self.ids, np.uint32), np.array(self.starts, np.int64)
        sizes, starts = (starts[1:] - starts[:-1])[numbers], starts[:-1][numbers]
        out = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            own = codes[a:b]
            out.append(np.append(ids[spread(sizes[own], starts[own])], np.uint32(self.end_id)))
        return out


def packed(pieces: Iterable[Piece], limits: Limits, window: int = WINDOW) -> Iterator[list[Piece]]:
    """Sequences of pieces, full in tokens unless another limit stops them; with all segments used, and at the end, they hold a power of two."""
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    source, waiting, ended = iter(pieces), [], False
    while True:
        # Short pieces wait until they fill a sequence in tokens or in segments.
        held = sum(len(p.ids) for p in waiting)
        while not ended and (len(waiting) < window or held < limits.tokens and len(waiting) < limits.segments):
            piece = next(source, None)
            if piece is None:
                ended = True
                break
            while len(piece.ids) >= limits.tokens and piece.size()[2] <= limits.loss_tokens + len(piece.ids) - limits.tokens:
                head, piece = piece.cut(limits.tokens)
                if head.size()[2] > limits.loss_tokens:
                    waiting.append(head)
                    held += len(head.ids)
                else:
                    yield [head]
            if len(piece.ids):
                waiting.append(piece)
                held += len(piece.ids)
        if not waiting:
            return
        if ended and sum(len(p.ids) for p in waiting) < limits.tokens:
            break
        sequence, room = [], most.copy()
        sizes = np.array([p.size() for p in waiting], float)
        free = np.ones(len(waiting), bool)
        while (room >= 1).all() and free.any():
            fits = free & (sizes <= room).all(axis=1)
            if fits.any():
                best = int(np.argmax(np.where(fits, sizes @ (room / most**2), -1)))
                sequence.append(waiting[best])
            else:
                best = int(np.argmax(np.where(free, sizes[:, 0], -1)))
                piece = waiting[best]
                head, rest = piece.cut(int(min(room[0], piece.prompt + room[2], len(piece.ids) - 1)))
                sequence.append(head)
                waiting.append(rest)
            free[best] = False
            room -= sequence[-1].size()
        waiting = [p for i, p in enumerate(waiting) if i >= len(free) or free[i]]
        held = limits.tokens - int(room[0])
        if room[0] and not room[1]:  # too many short pieces: a power of two of tokens needs no padding
            sequence, rest = shortened(sequence, held - (1 << held.bit_length() - 1))
            waiting += rest
        yield sequence
    yield from tail(waiting, limits)


def shortened(sequence: list[Piece], tokens: int) -> tuple[list[Piece], list[Piece]]:
    """The sequence without its last ``tokens`` tokens, and the pieces taken off."""
    kept, rest = list(sequence), []
    while tokens:
        piece = kept.pop()
        if len(piece.ids) > tokens:
            head, piece = piece.cut(len(piece.ids) - tokens)
            kept.append(head)
        tokens -= len(piece.ids)
        rest.append(piece)
    return kept, rest


def tail(waiting: list[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """The last pieces in sequences whose token counts are powers of two."""
    left = sum(len(p.ids) for p in waiting)
    while left:
        length = 1 << min(left, limits.tokens).bit_length() - 1
        sequence, room = [], np.array([length, limits.segments, limits.loss_tokens])
        while room.min() > 0 and waiting:
            piece = waiting.pop()
            take = int(min(len(piece.ids), room[0], piece.prompt + room[2]))
            head, rest = piece.cut(take)
            sequence.append(head)
            room -= head.size()
            if len(rest.ids):
                waiting.append(rest)
        left -= sum(len(p.ids) for p in sequence)
        yield sequence


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), id: str = "doc_id", text: str = "text",
    with_ids: bool = True, prompt: str | None = None,
) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset and, if asked for, ids.

    A null or empty text is one piece that holds the end id alone.  Rows with
    the same id are packed as separate documents.  ``tokenizer`` is a file that every executor
    can open; its vocabulary must not join text across white space.  Sequence
    ids are unique across tasks.  The column ``prompt``, if named, holds how many of a
    text's first tokens bear no loss; null counts as none.
    """
    kind = docs.schema[id].dataType.simpleString()
    schema = f"doc {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    schema += ", ids array<int>" if with_ids else ""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer, end_id)

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for part in slices(batch, "text", SLICE_BYTES):
                    free = part.column("prompt").to_pylist()
                    for doc, ids, first in zip(part.column("doc").to_pylist(), encoder.encode(part.column("text")), free):
                        yield Piece(doc, ids, 0, len(ids), min(max(first or 0, 0), len(ids)))

        number, rows = TaskContext.get().partitionId() << 40, []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            types = [out_types[0]] + [pa.int64()] * 6 + [pa.list_(pa.int32())] * with_ids
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for sequence in packed(pieces(), limits):
            offset = 0
            for p in sequence:
                row = (p.doc, p.start, len(p.ids), zlib.crc32(p.ids.astype("<u4").tobytes()), p.doc_tokens, number, offset)
                rows.append(row + ((p.ids.astype(np.int32),) if with_ids else ()))
                offset += len(p.ids)
            number += 1
            if len(rows) >= 5000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    from pyspark.sql.pandas.types import to_arrow_type

    out_types = [to_arrow_type(docs.schema[id].dataType)]
    names = ["doc", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    chosen = docs.select(F.col(f"`{id}`").alias("doc"), F.col(f"`{text}`").alias("text"), (F.col(f"`{prompt}`") if prompt else F.lit(0)).cast("long").alias("prompt"))
    return chosen.mapInArrow(pack, schema).withColumnRenamed("doc", id)
