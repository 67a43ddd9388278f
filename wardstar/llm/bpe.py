"""Byte-level BPE: exact encoding of whole texts to token ids, and decoding back to bytes.

Each partition runs the merges as a recursive DuckDB query over rows (word, position, token):
neighbouring tokens join the merge table, every word's leftmost pair of lowest rank is
contracted, and this repeats until no pair of a word can merge. A word is merged once in a
Python process, however often it occurs. Decoding joins ids to their bytes and aggregates in order.
Special tokens are not used: their strings are ordinary text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, repeat

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.columns import free_name
from wardstar.llm.text_bytes import slices, use_text_batches

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE = 1_000_000  # bytes of text encoded at once
BORDER = "\u2028"  # white space that texts hardly ever hold; those that do are split as a whole
MERGED = 20_000  # words in one recursive query
DECODED = 250_000  # ids decoded at once, unless one text has more
STEPS = 64  # merges of a word in one recursive query; longer words go on in the next one
KNOWN_WORDS, KNOWN_STRETCHES = 350_000, 220_000  # how many a process remembers before it starts afresh
KEPT_WORDS = 100_000  # how many it may still remember when a task has ended

# Rows of a word that can't merge any more leave with done = true. A pair's key holds its rank, the left token's
# position and that token's size, from the high bits down, so the least key is the leftmost pair of lowest rank.
MERGE_SQL = f"""
WITH RECURSIVE state(word, pos, token, step, done) AS (
  SELECT word, pos, token, 0::UTINYINT, false FROM symbols
  UNION ALL
  (WITH pairs AS MATERIALIZED (
     SELECT s.word, s.pos, s.token, s.step, (m.merged::BIGINT << 42) | (s.pos::BIGINT << 11) | (s.next_pos - s.pos) AS key
     FROM (SELECT word, pos, token, step, lead(token) OVER line AS next_token,
                  lead(word) OVER line AS next_word, lead(pos) OVER line AS next_pos
           FROM state WHERE NOT done AND step < {STEPS} WINDOW line AS (ORDER BY word, pos)) s
     LEFT JOIN merges m ON m.first = s.token AND m.second = s.next_token AND s.next_word = s.word),
   best AS (SELECT word, min(key) AS key, (min(key) >> 11) % 2147483648 + min(key) % 2048 AS gone FROM pairs GROUP BY word)
   SELECT p.word, p.pos, CASE WHEN p.key = b.key THEN (b.key >> 42)::INTEGER ELSE p.token END,
          (p.step + 1)::UTINYINT, b.key IS NULL
   FROM pairs p JOIN best b ON p.word = b.word WHERE p.pos IS DISTINCT FROM b.gone)
)
SELECT word, pos, token, done FROM state WHERE done OR step = {STEPS} ORDER BY word, pos
"""

# Sorting once before the aggregation takes a quarter of the time of sorting inside it. One thread keeps the order.
DECODE_SQL = """
SELECT doc, string_agg(letters, '') AS letters
FROM (SELECT t.doc, v.letters FROM tokens t JOIN vocabulary v ON v.token = t.token ORDER BY t.pos)
GROUP BY doc ORDER BY doc
"""


def read_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ranks from the rank file in ``folder`` (default: $TOKENIZER_DIR).
    The vocabulary has a fixed size, so it travels to the tasks whole."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def connect() -> duckdb.DuckDBPyConnection:
    """A private in-memory database for one task; it uses the task's core only and no disk."""
    return duckdb.connect(config={"threads": 1, "memory_limit": "700MB", "temp_directory": ""})


class Runs:
    """Runs of numbers under dense codes, kept in one array so that many are looked up at once."""

    def __init__(self) -> None:
        self.flat, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.append(self.starts, len(self.flat) + np.cumsum(sizes) - sizes)
        self.flat, self.sizes = np.append(self.flat, flat), np.append(self.sizes, sizes)

    def take(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs of these codes in a row, and their sizes."""
        sizes = self.sizes[codes]
        return self.flat[np.arange(sizes.sum()) + np.repeat(self.starts[codes] - np.cumsum(sizes) + sizes, sizes)], sizes


def run_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; runs may be empty."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(sizes))])


class Encoder:
    """Encodes texts with a merge table held in DuckDB. One lives in each Python process."""

    def __init__(self, ranks: dict[bytes, int]):
        rows = ((ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                if t[:i] in ranks and t[i:] in ranks)
        first, second, merged = np.fromiter(chain.from_iterable(rows), dtype=np.int32).reshape(-1, 3).T.copy()
        self.db = connect()
        self.db.register("given", pa.table({"first": first, "second": second, "merged": merged}))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM given")
        self.db.unregister("given")
        self.whole = ranks
        self.of_byte = np.array([ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int32)
        self.split = regex.compile(PATTERN).findall
        self.words: dict[str, int] = {}
        self.word_ids = Runs()  # token ids of each word
        self.forget_stretches()

    def forget_stretches(self) -> None:
        self.opening: dict[str, int] = {}  # stretches at the start of a text
        self.spaced: dict[str, int] = {}  # stretches after a space, written without it
        self.stretch_words = Runs()  # word codes of each stretch

    def merge(self, new: list[str]) -> None:
        """Learn the ids of new words, so many at a time that the query's rows stay few."""
        for start in range(0, len(new), MERGED):
            self.merge_some(new[start : start + MERGED])

    def merge_some(self, words: list[str]) -> None:
        found: list[np.ndarray | None] = [None] * len(words)
        data, rest = [], []
        for i, word in enumerate(words):
            raw = word.encode()
            rank = self.whole.get(raw)
            if rank is None:
                data.append(raw)
                rest.append(i)
            else:
                found[i] = np.array([rank], dtype=np.int32)
        lengths = np.fromiter(map(len, data), dtype=np.int64, count=len(data))
        word = np.repeat(np.array(rest, dtype=np.int32), lengths)
        pos = (np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
        token = self.of_byte[np.frombuffer(b"".join(data), dtype=np.uint8)]
        owners = [np.flatnonzero([f is not None for f in found]).astype(np.int32)]
        tokens = [np.array([f[0] for f in found if f is not None], dtype=np.int32)]
        while len(word):
            self.db.register("symbols", pa.table({"word": word, "pos": pos, "token": token}))
            out = self.db.sql(MERGE_SQL).to_arrow_table()
            word, pos, token, done = (out[c].to_numpy() for c in ("word", "pos", "token", "done"))
            owners.append(word[done])
            tokens.append(token[done])
            word, pos, token = word[~done], pos[~done], token[~done]
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        self.word_ids.add(np.concatenate(tokens)[order], np.bincount(owner, minlength=len(words)))
        for word in words:
            self.words[word] = len(self.words)

    def learn(self, texts: list[str]) -> range:
        """Split stretches of text into words, learn the new words, and give the stretches codes. No stretch
        holds BORDER: between two of them it is always a word of its own, so all are split in one go."""
        pieces = self.split(BORDER.join(texts) + BORDER) if texts else []
        self.merge(list(set(pieces).difference(self.words)))
        words = np.fromiter(map(self.words.__getitem__, pieces), dtype=np.int32, count=len(pieces))
        border = words == self.words.get(BORDER, -1)
        first = len(self.stretch_words.sizes)
        self.stretch_words.add(words[~border], np.diff(np.append(-1, np.flatnonzero(border))) - 1)
        return range(first, first + len(texts))

    def codes(self, stretches: list[str], known: dict[str, int], before: str) -> np.ndarray:
        """The codes of stretches, new ones learned; -1 for one that a cut at a space may have changed."""
        codes = np.fromiter(map(known.get, stretches, repeat(-2)), dtype=np.int64, count=len(stretches))
        new = np.flatnonzero(codes == -2).tolist()
        if new:
            fresh = {stretches[i] for i in new}
            plain = [p for p in fresh if p and p == p.strip() and BORDER not in p]
            known.update(dict.fromkeys(fresh, -1))
            known.update(zip(plain, self.learn([before + p for p in plain])))
            codes[new] = [known[stretches[i]] for i in new]
        return codes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has.

        No match of the pattern reaches across a space between two characters that aren't white
        space, so texts are cut there and each distinct stretch is split once. A text with other
        white space beside a space is split as a whole.
        """
        if len(self.words) > KNOWN_WORDS:
            self.words, self.word_ids = {}, Runs()
            self.forget_stretches()
        if len(self.spaced) > KNOWN_STRETCHES:
            self.forget_stretches()
        cut = [text.split(" ") for text in texts]
        counts = np.fromiter(map(len, cut), dtype=np.int64, count=len(cut))
        opening = [parts.pop(0) for parts in cut]
        spaced = list(chain.from_iterable(cut))
        first = np.zeros(len(opening) + len(spaced), dtype=bool)
        first[np.cumsum(counts) - counts] = True
        codes = np.empty(len(first), dtype=np.int64)
        codes[first] = self.codes(opening, self.opening, "")
        codes[~first] = self.codes(spaced, self.spaced, " ")
        whole = run_sums(codes < 0, counts) > 0
        if whole.any():
            codes = codes[np.repeat(~whole, counts)]
            left = np.where(whole, 0, counts)
            codes = np.insert(codes, (np.cumsum(left) - left)[whole],
                              self.learn_whole([texts[i] for i in np.flatnonzero(whole)]))
            counts = np.where(whole, 1, counts)
        words, sizes = self.stretch_words.take(codes)
        ids, lengths = self.word_ids.take(words)
        return ids, run_sums(run_sums(lengths, sizes), counts)

    def learn_whole(self, texts: list[str]) -> range:
        """Split texts on their own, learn the new words, and give the texts codes."""
        pieces = [self.split(text) for text in texts]
        self.merge(list(set(chain.from_iterable(pieces)).difference(self.words)))
        words = [self.words[p] for own in pieces for p in own]
        first = len(self.stretch_words.sizes)
        self.stretch_words.add(np.array(words, dtype=np.int32), np.array(list(map(len, pieces))))
        return range(first, first + len(texts))


_encoders: dict[int, Encoder] = {}  # kept between the tasks of a Python process, for the words it knows


def encoder_of(ranks: dict[bytes, int]) -> Encoder:
    mark = hash(frozenset(ranks.items()))
    if mark not in _encoders:
        _encoders.clear()
        _encoders[mark] = Encoder(ranks)
    return _encoders[mark]


@contextmanager
def task_encoder(ranks: dict[bytes, int]) -> Iterator[Encoder]:
    """The process's encoder for one task. Python processes outlive their tasks and do other work next, so an
    encoder that has learned many words is given up with its database; a new one takes little time beside them."""
    encoder = encoder_of(ranks)
    try:
        yield encoder
    finally:
        if len(encoder.words) > KEPT_WORDS:
            _encoders.clear()


def list_array(flat: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(flat, pa.int32()))


def encode_texts(texts: pa.Array, encoder: Encoder) -> pa.Array:
    done = [pa.array([], pa.list_(pa.int32()))]
    for part in slices(texts, SLICE):
        done.append(list_array(*encoder.encode([t or "" for t in part.to_pylist()])))
    return pa.concat_arrays(done)


class Decoder:
    """Decodes ids with a vocabulary held in DuckDB. A byte is written there as the character of the same
    number, since only text can be aggregated."""

    def __init__(self, ranks: dict[bytes, int]):
        self.db = connect()
        self.db.register("given", pa.table({"token": pa.array(ranks.values(), pa.int32()),
                                            "letters": [t.decode("latin-1") for t in ranks]}))
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")

    def decode(self, lists: pa.Array) -> pa.Array:
        counts = np.where(lists.is_valid().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy()), 0)
        flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(counts)
        out, start = [b""] * len(lists), 0
        while start < len(lists):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + DECODED, side="right")))
            doc = np.repeat(np.arange(start, stop, dtype=np.int32), counts[start:stop])
            self.db.register("tokens", pa.table({"doc": doc, "pos": np.arange(len(doc), dtype=np.int32),
                                                 "token": flat[done : done + len(doc)]}))
            found = self.db.sql(DECODE_SQL).to_arrow_table()
            for i, letters in zip(found["doc"].to_pylist(), found["letters"].to_pylist()):
                out[i] = letters.encode("latin-1")
            start = stop
        return pa.array(out, pa.binary())


def encode_column(text: Column, ranks: dict[bytes, int]) -> Column:
    """The token ids of a text; none for an empty or null text."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_encoder(ranks) as encoder:
            for texts in batches:
                yield encode_texts(texts, encoder)

    return F.arrow_udf(encode, "array<int>").asNondeterministic()(text)


def decode_column(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for; no bytes for an empty or null list. An id that the
    vocabulary lacks stands for nothing."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(ranks)
        for lists in batches:
            yield decoder.decode(lists)

    return F.arrow_udf(decode, "binary").asNondeterministic()(ids)


def round_trips(batches: Iterator[pa.Array], ranks: dict[bytes, int]) -> Iterator[pa.Array]:
    """For each batch of texts, their ids and the bytes that these decode to."""
    with task_encoder(ranks) as encoder:
        decoder = Decoder(ranks)
        for texts in batches:
            ids = encode_texts(texts, encoder)
            yield pa.StructArray.from_arrays([ids, decoder.decode(ids)], names=["ids", "decoded"])
            pa.default_memory_pool().release_unused()  # else what a large batch took stays with the process


def round_trip_column(text: Column, ranks: dict[bytes, int]) -> Column:
    """struct(ids, decoded): a text's ids and the bytes they decode to, in one Python process."""

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from round_trips(batches, ranks)

    return F.arrow_udf(both, "ids array<int>, decoded binary").asNondeterministic()(text)


def tokenize_documents(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    ranks = read_ranks(folder)
    use_text_batches(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    coded = docs.select("doc_id", round_trip_column(F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", "coded.*").select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Documents ready for training: their text replaced by ``ids`` and ``n_tokens``, and whether the ids
    decode to exactly the text's bytes (``exact``; a null text counts as empty)."""
    use_text_batches(docs.sparkSession)
    own = free_name(docs, "_coded")
    coded = docs.withColumn(own, round_trip_column(F.col("text"), ranks))
    return coded.select(*[c for c in docs.columns if c.lower() not in ("text", "ids", "n_tokens", "exact")], f"{own}.ids",
                       F.size(f"{own}.ids").cast("long").alias("n_tokens"),
                       (F.col(f"{own}.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"))
