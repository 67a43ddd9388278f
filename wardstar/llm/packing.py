"""Packing examples into sequences of a fixed length by vector bin packing.

An example takes up room in three ways at once: tokens, one segment, and tokens that bear loss. From the
largest down, each goes to the sequence whose room left matches its needs best (the greatest dot product).
Plain text may be cut, so the emptier sequences then fill the others to the end.
Every task packs its own examples, so nothing is shuffled, and a task run again packs them in the same way.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardstar.llm.bpe import Runs, run_sums
from wardstar.llm.text_bytes import bytes_of, slices, use_text_batches

TOKENIZER_FILE = "word_bpe_49k.json"
END = 1  # the id after each document
WAITING = 2_048  # examples that a task chooses from
SLICE = 6_000_000  # bytes of text encoded at once
KNOWN_WORDS = 700_000  # how many a process remembers before it starts afresh
PIECES = 20_000  # rows that a task hands on at once


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 2048
    segments: int = 128
    loss: int = 2048


@dataclass
class Piece:
    """Consecutive ids of one example, from ``start`` on. ``loss`` is null for plain text, which may be cut."""

    key: object
    start: int
    ids: np.ndarray
    loss: int | None
    whole: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return replace(self, ids=self.ids[:at]), replace(self, start=self.start + at, ids=self.ids[at:])


def needs_of(piece: Piece) -> np.ndarray:
    """The room that a piece takes up, in the order of the limits."""
    return np.array([len(piece.ids), 1, len(piece.ids) if piece.loss is None else piece.loss])


class Packer:
    """Packs a stream of examples, of which WAITING at most are held at a time."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.most = np.array([limits.tokens, limits.segments, limits.loss], dtype=np.int64)
        self.waiting: list[Piece] = []
        self.done: list[list[Piece] | Piece] = []

    def add(self, piece: Piece) -> None:
        """Plain text longer than a sequence fills some on its own; what is left waits with the others."""
        most = min(self.limits.tokens, self.limits.loss)
        while piece.loss is None and len(piece.ids) >= most:
            full, piece = piece.cut(most)
            self.close([full])
        if (needs_of(piece) > self.most).any():
            self.done.append(piece)  # fits no sequence
        elif len(piece.ids):
            self.waiting.append(piece)
            if len(self.waiting) >= WAITING:
                self.place()

    def place(self, last: bool = False) -> None:
        """Pack all that wait, into as many sequences as they need at least, and more where they don't fit."""
        if not self.waiting:
            return
        needs = np.array([needs_of(p) for p in self.waiting])
        demand = (needs / self.most).sum(axis=0)
        # a kind of room that is asked for more counts for more
        weights = demand / demand.sum() / self.most**2.0
        room = np.tile(self.most, (len(needs), 1))
        opened = max(1, int(np.ceil(demand.max())))
        held: list[list[Piece]] = [[] for _ in needs]
        for i in np.argsort(-(needs * weights * self.most).sum(axis=1), kind="stable"):
            match = np.where((needs[i] <= room[:opened]).all(axis=1), room[:opened] @ (weights * needs[i]), -1.0)
            best = int(match.argmax())
            if match[best] < 0:
                best, opened = opened, opened + 1
            held[best].append(self.waiting[i])
            room[best] -= needs[i]
        order = np.argsort(room[:opened, 0], kind="stable")
        held, room = [held[i] for i in order], room[order]
        self.level(held, room)
        held = [own for own in held if own]
        self.waiting = [] if last else held.pop()  # the emptiest goes on with the next examples
        for own in held:
            self.close(own)

    def level(self, held: list[list[Piece]], room: np.ndarray) -> None:
        """Fill the fuller sequences to the end with plain text from the emptier ones."""
        giver = len(held) - 1
        for taker, own in enumerate(held):
            while (rest := min(room[taker, 0], room[taker, 2])) and room[taker, 1]:
                while giver > taker and not (plain := [i for i, p in enumerate(held[giver]) if p.loss is None]):
                    giver -= 1
                if giver <= taker:
                    return
                piece = held[giver].pop(plain[-1])
                if len(piece.ids) > rest:
                    piece, tail = piece.cut(rest)
                    held[giver].append(tail)
                own.append(piece)
                room[taker] -= needs_of(piece)

    def close(self, own: list[Piece]) -> None:
        """Finish a sequence. One of plain text that isn't full is cut at powers of two, which need no padding."""
        held = sum(len(p.ids) for p in own)
        if held == self.limits.tokens or any(p.loss is not None for p in own):
            self.done.append(own)
            return
        while held:
            part, left = [], 1 << (held.bit_length() - 1)
            held -= left
            while left:
                piece = own.pop(0)
                if len(piece.ids) > left:
                    piece, tail = piece.cut(left)
                    own.insert(0, tail)
                part.append(piece)
                left -= len(piece.ids)
            self.done.append(part)


def pack_batches(batches: Iterator[pa.RecordBatch], limits: Limits) -> Iterator[pa.RecordBatch]:
    """Pack rows of (id, ids, loss) and yield their pieces."""
    packer, number, kind = Packer(limits), TaskContext.get().partitionId() << 33, None

    def pieces(least: int) -> Iterator[pa.RecordBatch]:
        nonlocal number
        if sum(len(d) if isinstance(d, list) else 1 for d in packer.done) < least:
            return
        rows = []
        for sequence in packer.done:
            if isinstance(sequence, Piece):
                rows.append((sequence.key, 0, sequence.ids.tobytes(), sequence.whole, None, None))
                continue
            offset = 0
            for p in sequence:
                rows.append((p.key, p.start, p.ids.tobytes(), p.whole, number, offset))
                offset += len(p.ids)
            number += 1
        packer.done = []
        columns = list(zip(*rows))
        kinds = [kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                              names=["id", "start", "ids", "whole", "sequence_id", "offset"])

    for batch in batches:
        kind = batch["id"].type
        for key, ids, loss in zip(*(batch[c].to_pylist() for c in ("id", "ids", "loss"))):
            own = np.frombuffer(ids or b"", dtype="<u4")
            packer.add(Piece(key, 0, own, loss, len(own)))
            if len(packer.done) >= PIECES:
                yield from pieces(PIECES)
    packer.place(last=True)
    yield from pieces(1)


def pieces_of(examples: DataFrame) -> str:
    kind = examples.schema["id"].dataType.simpleString()
    return f"id {kind}, start long, ids binary, whole long, sequence_id long, offset long"


def pack(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """(id, start, ids, whole, sequence_id, offset) for each piece of an example in a sequence.

    ``examples`` has (id, ids, loss): token ids as little-endian 32-bit numbers, and how many of them bear
    loss. Such an example stays whole. Where ``loss`` is null, the example is plain text: all its ids bear loss,
    and it may be cut. ``start`` counts the example's ids before the piece, ``whole`` all its ids, and ``offset``
    the sequence's ids before it. Ids may repeat or be null; other columns are ignored.

    An example that alone breaks a limit comes back with a null sequence. One without ids (or null) fills no
    room and has no piece. An empty table gives an empty result.
    """
    return examples.select("id", "ids", F.col("loss").cast("int").alias("loss")).mapInArrow(
        lambda batches: pack_batches(batches, limits), pieces_of(examples))


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's definition from ``folder`` (default: $TOKENIZER_DIR). Its size is fixed, so tasks get it whole."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


SPACE, WORD, MARK, QUOTE = 0, 1, 2, 3
KINDS = np.full(256, MARK, dtype=np.uint8)
KINDS[[9, 10, 11, 12, 13, 32]] = SPACE
KINDS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = WORD
KINDS[128:] = 4  # part of a character outside ASCII: never a border
KINDS[ord("'")] = QUOTE


class WordEncoder:
    """Encodes whole texts, each distinct word once.

    The tokenizer drops white space, and none of its matches reaches from a letter to a following mark, or from
    a mark other than an apostrophe to a following letter. So texts are cut there, and equal parts have equal ids.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.runs = Runs()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        data, offsets = bytes_of(texts)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        kinds = KINDS[data]
        border = np.ones(len(data) + 1, dtype=bool)
        before, after = kinds[:-1], kinds[1:]
        border[1:-1] = ((before == SPACE) != (after == SPACE)) | ((before == WORD) & ((after == MARK) | (after == QUOTE))) | (
            (before == MARK) & (after == WORD))
        border[offsets] = True
        ends = np.flatnonzero(border)
        starts, ends = ends[:-1], ends[1:]
        filled = kinds[starts] != SPACE if len(starts) else np.zeros(0, dtype=bool)
        # white space is dropped, and the rest are words side by side
        kept = data[kinds != SPACE]
        sizes = (ends - starts)[filled]
        words = pa.Array.from_buffers(pa.string(), len(sizes), [
            None, pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(kept))])
        distinct = words.dictionary_encode()
        names = distinct.dictionary.to_pylist()
        new = [w for w in names if w not in self.known]
        if new:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.runs.add(np.array([i for ids in found for i in ids], dtype=np.int32), np.array(list(map(len, found))))
        codes = np.array([self.known[w] for w in names], dtype=np.int64)[distinct.indices.to_numpy()]
        ids, lengths = self.runs.take(codes)
        words_before = np.searchsorted(starts[filled], offsets)
        return ids, run_sums(lengths, np.diff(words_before))


_encoders: dict[str, WordEncoder] = {}  # kept between the tasks of a Python process, for the words it knows


def encode_batches(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Rows of (id, text) as examples of plain text, each closed by END."""
    if definition not in _encoders:
        _encoders[definition] = WordEncoder(definition)
    encoder = _encoders[definition]
    for batch in batches:
        at = 0
        for texts in slices(batch["text"], SLICE):
            ids, counts = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(counts), END).astype("<u4")
            ends = np.append(0, np.cumsum(counts + 1)) * 4
            yield pa.record_batch({
                "id": batch["id"].slice(at, len(texts)),
                "ids": pa.Array.from_buffers(pa.large_binary(), len(texts), [
                    None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)]),
                "loss": pa.nulls(len(texts), pa.int32())})
            at += len(texts)


def pack_texts(docs: DataFrame, definition: str, limits: Limits = Limits()) -> DataFrame:
    """The pieces of whole texts, as ``pack`` gives them for plain text. ``docs`` has (id, text).

    A null text is an empty one: it consists of END alone.
    """
    use_text_batches(docs.sparkSession)
    return docs.select("id", "text").mapInArrow(
        lambda batches: pack_batches(encode_batches(batches, definition), limits), pieces_of(docs))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumnRenamed("doc_id", "id")
    return pack_texts(docs, read_tokenizer()).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), F.col("whole").alias("doc_tokens"), "sequence_id", "offset")
