"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

Documents are weighted sets of five-word shingles. Improved consistent weighted sampling (Ioffe, 2010)
draws samples that two documents share with a probability equal to their weighted Jaccard similarity.
Bands of samples propose pairs, and the exact weighted Jaccard similarity of the whole texts decides.

A shingle weighs its count in the text times its inverse document frequency over the whole corpus. Near
copies make their own shingles frequent, so the inverse document frequency falls slowly: it is 1 for
shingles in at most ``RARE`` of all documents and sinks with the logarithm to ``FLOOR`` for one in all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.components import components
from wardstar.llm.text_bytes import bytes_of, slices
from wardstar.session import fresh_dir

WORDS = 5  # in a shingle
SIMILAR = 0.8  # least weighted Jaccard similarity of near duplicates
BANDS, ROWS = 16, 4  # a pair at 0.8 shares a band with probability 0.9998
RARE, FLOOR = 0.01, 0.8
CELLS = 2**18  # counters of the document frequencies; shingles that share one count together
BLOCK = 8_000_000  # bytes of text on either side of the comparisons that one task makes around a document
SLICE = 4_000_000  # bytes of text that are hashed at once
MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))  # multipliers of the murmur3 finalizer


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (the finalizer of murmur3)."""
    for factor in MIX:
        x = (x ^ (x >> np.uint64(33))) * factor
    return x ^ (x >> np.uint64(33))


def powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [base] * (count - 1), dtype=np.uint64))


NO_WORD = r"[^\p{L}\p{M}\p{N}]+"
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64) + np.uint64(1)
PLACES = powers(0x9E3779B97F4A7C15, 256)  # a byte's factor by its place in the word
ORDER = powers(0xD6E8FEB86659FD93, WORDS)  # a word's factor by its place in the shingle


def plain_words(texts: pa.Array) -> pa.Array:
    """The texts with non-ASCII ones in lower case, and a space for whatever isn't a letter, mark or digit.
    Scripts written without spaces between words get one around each character."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    wide = pc.not_equal(pc.binary_length(texts), pc.utf8_length(texts))
    if not pc.any(wide).as_py():
        return texts
    words = pc.replace_substring_regex(pc.utf8_lower(texts.filter(wide)), NO_WORD, " ")
    if pc.any(pc.match_substring_regex(words, UNSPACED)).as_py():
        words = pc.replace_substring_regex(words, f"({UNSPACED})", r" \1 ")
    return pc.replace_with_mask(texts, wide, words)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and how many words each text has. Words are runs of ASCII letters (in either
    case), digits and non-ASCII bytes; ``plain_words`` leaves no other non-ASCII bytes than those of words."""
    inside = IS_WORD[data]
    opens, shuts = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    shuts[:-1] &= ~inside[1:]
    edges = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(data))]
    opens[edges], shuts[edges - 1] = inside[edges], inside[edges - 1]
    first, last = np.flatnonzero(opens), np.flatnonzero(shuts) + 1
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(starts) - 1, np.int64)
    at = np.flatnonzero(inside)
    sizes = last - first
    place = at - np.repeat(first, sizes)
    sums = np.add.reduceat(FOLD[data[at]] * PLACES[place & 255], np.cumsum(sizes) - sizes)
    return scramble(sums), np.diff(np.searchsorted(first, starts))


@dataclass
class Shingles:
    """Distinct shingles of some texts in a row, sorted in each text, with their counts."""

    keys: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray  # distinct shingles of each text


def shingles_of(texts: pa.Array) -> Shingles:
    """The shingles of texts. A text of fewer than five words has one shingle of all its words; one without
    words has none."""
    words, counts = word_hashes(*bytes_of(plain_words(texts)))
    ends = np.cumsum(counts)
    padded = np.append(words, np.zeros(WORDS - 1, np.uint64))
    room = np.repeat(ends, counts) - np.arange(len(words))  # words from here to the end of the text
    keys = np.zeros(len(words), np.uint64)
    for i in range(WORDS):
        keys += np.where(room > i, padded[i : i + len(words)] * ORDER[i], 0).astype(np.uint64)
    keep = (room >= WORDS) | (np.arange(len(words)) == np.repeat(ends - counts, counts))
    keys = scramble(keys[keep])
    cuts = np.append(0, np.cumsum(np.where(counts > 0, np.maximum(1, counts - WORDS + 1), 0)))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        keys[a:b].sort()
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    new[cuts[:-1][cuts[:-1] < cuts[1:]]] = True
    at = np.flatnonzero(new)
    return Shingles(keys[at], np.diff(np.append(at, len(keys))), np.diff(np.searchsorted(at, cuts)))


def cell(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(46)).astype(np.int64)


def document_weights(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency for each counter, from all documents.

    A shingle's frequency is read from the counter it shares with others. The counters grow in
    proportion to the documents, so their error relative to the number of documents is the same at
    every size: shingles per document / CELLS, far below ``RARE``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, rows = np.zeros(CELLS, np.int32), 0
        for batch in batches:
            for part in slices(batch.column(0), SLICE):
                totals += np.bincount(cell(shingles_of(part).keys), minlength=CELLS).astype(np.int32)
                rows += len(part)
        parts = totals.reshape(64, -1)
        yield pa.record_batch({"part": pa.array(range(64), pa.int32()), "counts": [p.tobytes() for p in parts],
                               "rows": pa.array([rows] * 64, pa.int64())})

    def add(rows: pd.DataFrame, given: type) -> pd.DataFrame:
        total = np.zeros(CELLS // 64, np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, given)
        return pd.DataFrame({"part": rows["part"][:1], "counts": [total.tobytes()], "rows": [rows["rows"].sum()]})

    # first the counters of up to 256 tasks are summed, then these sums, so that no group holds a row of every task
    kind = "part int, counts binary, rows long"
    bundle = F.floor(F.spark_partition_id() / 256)
    some = docs.select("text").mapInArrow(count, kind).withColumn("bundle", bundle).groupBy("part", "bundle").applyInPandas(
        lambda rows: add(rows, np.int32), kind)
    sums = some.groupBy("part").applyInPandas(lambda rows: add(rows, np.int64), kind).orderBy("part").collect()
    if not sums:
        return np.ones(CELLS, np.float32)
    share = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sums]) / max(1, sums[0]["rows"])
    fall = (1 - FLOOR) * np.log(np.clip(share, RARE, 1) / RARE) / np.log(1 / RARE)
    return (1 - fall).astype(np.float32)


class Sampler:
    """Improved consistent weighted sampling with the random numbers of a shingle read from tables.

    For sample j a shingle's hash picks r and beta from one table and c from another. With
    t = floor(ln(weight) / r + beta), the shingle with the least ln(c) - r (t - beta + 1) is drawn.
    """

    def __init__(self, samples: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.r, self.beta = rng.gamma(2, 1, 4096), rng.uniform(0, 1, 4096)
        self.ln_c = np.log(rng.gamma(2, 1, 65536))
        self.unit = self.r * (self.beta - 1)  # for a weight of 1, where t is 0
        self.factors = rng.integers(2**62, 2**63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def draw(self, shingles: Shingles, weights: np.ndarray) -> np.ndarray:
        """Samples (rows: samples, columns: texts with shingles). Equal numbers are equal samples."""
        first = np.append(0, np.cumsum(shingles.sizes))[:-1][shingles.sizes > 0]
        out = np.empty((len(self.factors), len(first)))
        other = np.flatnonzero(weights != 1)
        logs = np.log(weights[other])
        for j, factor in enumerate(self.factors):
            mixed = shingles.keys * factor
            which, c = (mixed >> np.uint64(52)).astype(np.intp), ((mixed >> np.uint64(36)) & np.uint64(65535)).astype(np.intp)
            value = self.unit[which]
            r, beta = self.r[which[other]], self.beta[which[other]]
            value[other] = -r * (np.floor(logs / r + beta) - beta + 1)
            out[j] = np.minimum.reduceat(value + self.ln_c[c], first)
        return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One number for each band of samples, as a row for each text."""
    bits = samples.view(np.uint64).reshape(BANDS, ROWS, -1)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[:, None] * ORDER[1]
    for i in range(ROWS):
        keys = scramble(keys ^ bits[:, i])
    return keys.T.view(np.int64)


def signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """(doc_id, digest, bands): the digest of the exact text, and the band keys; none without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(BANDS * ROWS)
        for batch in batches:
            done = [pa.array([], pa.list_(pa.int64()))]
            for part in slices(batch.column("text"), SLICE):
                found = shingles_of(part)
                has = found.sizes > 0
                keys = np.zeros((0, BANDS), np.int64)
                if has.any():
                    keys = band_keys(sampler.draw(found, found.counts * idf[cell(found.keys)].astype(np.float64)))
                done.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(has * BANDS)), pa.int32()),
                                                     pa.array(np.ascontiguousarray(keys).ravel())))
            yield pa.record_batch([batch.column("doc_id"), batch.column("digest"), pa.concat_arrays(done)],
                                  names=["doc_id", "digest", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.md5("text").alias("digest"), "text").mapInArrow(
        sign, f"doc_id {kind}, digest string, bands array<long>")


def similarities(pairs: DataFrame, docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``pairs`` (a, b) with the exact weighted Jaccard similarity of the two texts, and the bytes of b's."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, at = [], 0
            for part in slices(batch.column("text_a"), SLICE // 4):
                other = batch.column("text_b").slice(at, len(part))
                at += len(part)
                sides = []
                for texts in (part, other):
                    found = shingles_of(texts)
                    weights = found.counts * idf[cell(found.keys)].astype(np.float64)
                    cuts = np.cumsum(found.sizes)[:-1]
                    sides.append(zip(np.split(found.keys, cuts), np.split(weights, cuts)))
                for (keys, own), (others, their) in zip(*sides):
                    place = np.minimum(np.searchsorted(others, keys), len(others) - 1)
                    common = np.flatnonzero(others[place] == keys)
                    both = np.minimum(own[common], their[place[common]]).sum()
                    out.append(both / (own.sum() + their.sum() - both))
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(out, pa.float64()), batch.column("size")],
                                  names=["a", "b", "similarity", "size"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    text = lambda side: docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    return pairs.join(text("b"), "b").join(text("a"), "a").select(
        "a", "b", "text_a", "text_b", F.octet_length("text_b").cast("long").alias("size")).mapInArrow(
        compare, f"a {kind}, b {kind}, similarity double, size long")


def common_weights(keys: np.ndarray, weights: np.ndarray, others: np.ndarray, their: np.ndarray,
                   owner: np.ndarray, texts: int) -> np.ndarray:
    """The weight that one text (sorted keys) shares with each of many texts, given in a row."""
    place = np.minimum(np.searchsorted(keys, others), len(keys) - 1)
    common = np.flatnonzero(keys[place] == others)
    return np.bincount(owner[common], np.minimum(their[common], weights[place[common]]), minlength=texts)


def further_links(scored: DataFrame, docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """Links (a, b) of documents that aren't similar to the first document of a band they are in.

    ``scored`` has each first document ``a`` with the others ``b`` of its bands. Around each ``a``, the
    others are cut into blocks of about ``BLOCK`` bytes. Those not similar to it are cut into parts of
    that size, and each part is compared with every block, so a task's memory doesn't grow with the
    group. A task returns a forest of its links, in which ``a`` stands for all that are similar to it.
    """
    apart = F.col("similarity") < SIMILAR
    cuts = lambda size: F.greatest(F.lit(1), F.ceil(F.sum(size) / BLOCK)).cast("long")
    groups = scored.groupBy("a").agg(
        F.count("*").alias("n"), F.count_if(apart).alias("apart"), cuts(F.col("size")).alias("blocks"),
        cuts(F.when(apart, F.col("size")).otherwise(0)).alias("parts")).filter("n > 1 and apart > 0").drop("n", "apart")
    around = scored.join(groups, "a").withColumn("linked", ~apart)
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    placed = around.select("a", "b", "linked", F.lit(False).alias("asks"),
                           F.pmod(F.xxhash64("b"), "blocks").alias("block"), each("parts").alias("part"))
    asking = around.filter(~F.col("linked")).select(
        "a", "b", "linked", F.lit(True).alias("asks"), each("blocks").alias("block"),
        F.pmod(F.xxhash64(F.lit("part"), "b"), "parts").alias("part"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        hub, up = rows["a"].iat[0], {}

        def root(x: int) -> int:
            while up.get(x, x) != x:
                x = up[x]
            return x

        held, asks = rows[~rows["asks"]], rows[rows["asks"]]
        sides = []
        for part in (held, asks):
            found = shingles_of(pa.array(part["text"], pa.string()))
            sides.append((found.keys, found.counts * idf[cell(found.keys)].astype(np.float64), found.sizes))
        keys, weights, sizes = sides[0]
        owner = np.repeat(np.arange(len(held)), sizes)
        total = np.bincount(owner, weights, minlength=len(held))
        ids = np.where(held["linked"], hub, held["b"])
        cuts = np.cumsum(sides[1][2])[:-1]
        for own, mine, doc in zip(np.split(sides[1][0], cuts), np.split(sides[1][1], cuts), asks["b"]):
            both = common_weights(own, mine, keys, weights, owner, len(held))
            for other in np.unique(ids[both >= SIMILAR * (mine.sum() + total - both)]).tolist():
                x, y = root(doc), root(other)
                up[max(x, y)] = min(x, y)
        linked = [x for x in up if root(x) != x]
        return pd.DataFrame({"a": [root(x) for x in linked], "b": linked})

    texts = docs.select(F.col("doc_id").alias("b"), "text")
    return placed.union(asking).join(texts, "b").groupBy("a", "block", "part").applyInPandas(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, kept) for each document: near duplicates share a class, named by its smallest id,
    and the document with that id is kept.

    Equal texts always share a class. Other texts do if links of weighted Jaccard similarity >= 0.8 lead
    from one to the other. A null text, or one without words, is a class of its own unless its text is equal
    to another's; nulls never are. Ids are expected to be unique and not null.

    In each band, documents are first compared with the one of smallest id. Two that are similar to it are
    linked already. Those that aren't are then compared with all others around that document, in blocks, so
    no band is cut short and no link is lost.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    docs = docs.select("doc_id", "text")
    idf = document_weights(docs)
    signed = stored(signatures(docs, idf), "signatures")
    copies = signed.filter(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.min("bands").alias("bands"))
    members = stored(copies.select(F.col("first").alias("b"), F.explode("bands").alias("band")), "bands")
    hubs = members.groupBy("band").agg(F.min("b").alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
    near = stored(members.join(hubs, "band").filter("a <> b"), "candidates")
    scored = stored(similarities(near.select("a", "b").distinct(), docs, idf), "first-pairs")

    links = scored.filter(F.col("similarity") >= SIMILAR).select("a", "b").union(
        stored(further_links(scored, docs, idf), "further-links"))
    groups = components(links)
    classes = copies.join(groups, copies["first"] == groups["id"], "left").select(
        "digest", F.coalesce("component", "first").alias("class_id"))
    return signed.join(classes, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")).withColumn(
        "kept", F.col("doc_id") == F.col("class_id"))


def deduplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class. Columns and their order stay."""
    dropped = near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
