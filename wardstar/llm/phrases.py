"""Phrases whose words occur together far more often than chance, for each language.

Phrases grow word by word from their first one. A phrase of count a that splits into parts of counts l and r
scores 1000 * a * n / (l * r) among n words. As a is at most r, whatever grows from a beginning of count l
scores 1000 * n / l at most: rare beginnings promise most and are grown first. A language is settled once what
its other first words promise is less than its last wanted score.

Texts are read once for each length. What to count is held in filters of a fixed size: these let a few other
phrases through, which exact counts by their words then tell apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.llm.text_bytes import bytes_of, slices, use_text_batches
from wardstar.session import fresh_dir

LONGEST = 5  # words in a phrase
LEAST = 100  # times that a phrase occurs at least
WANTED = 2_000  # phrases for each language
FRONT = 0.35  # share of a language's words whose rarest are grown first; then come the others
CHUNK = 2_000_000  # bytes of text read at once
CELLS = 2**20  # 64-bit cells of a filter

WORD, SPACE, BREAK = 0, 1, 2
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[[9, 32]] = SPACE
KINDS[[10, 11, 12, 13, *b".,;:!?"]] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ODD = np.uint64(0x9E3779B97F4A7C15)  # 2^64 over the golden ratio: spreads neighbouring numbers


def mixed(marks: np.ndarray) -> np.ndarray:
    marks = (marks ^ (marks >> np.uint64(32))) * ODD
    return marks ^ (marks >> np.uint64(29))


class Words:
    """The words of one stretch of text: their letters, pieces and marks (hashes)."""

    def __init__(self, data: np.ndarray):
        data = LOWER[data]
        kinds = KINDS[data]
        inside = np.concatenate([[False], kinds == WORD, [False]])
        borders = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = borders[::2], borders[1::2]
        self.count = len(starts)
        self.piece = np.cumsum(kinds == BREAK, dtype=np.int32)[starts]
        sizes = ends - starts
        letters = data[inside[1:-1]]
        offsets = np.append(0, np.cumsum(sizes))
        self.texts = pa.Array.from_buffers(pa.string(), self.count, [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
        self.mark = np.zeros(0, dtype=np.uint64)
        if self.count:
            powers = np.cumprod(np.full(int(sizes.max()), ODD))
            place = np.arange(len(letters), dtype=np.int32)
            place -= np.repeat(offsets[:-1].astype(np.int32), sizes)
            weighed = powers[place]
            weighed *= letters
            self.mark = mixed(np.add.reduceat(weighed, offsets[:-1]))

    def phrase_marks(self, seed: int, length: int) -> np.ndarray:
        """The mark of the ``length`` words from each word on, whether or not they lie in one piece."""
        size = max(0, self.count - length + 1)
        marks = np.full(size, seed, dtype=np.uint64)
        for k in range(length):
            marks = mixed(marks * ODD + self.mark[k : k + size])
        return marks

    def codes(self, starts: np.ndarray, reach: range) -> np.ndarray:
        """A number for each word that lies within ``reach`` of a start; equal words have equal numbers."""
        used = np.zeros(self.count + 1, dtype=bool)
        for k in reach:
            used[np.clip(starts + k, 0, self.count)] = True
        used = np.flatnonzero(used[:-1])
        codes = np.zeros(self.count, dtype=np.int64)
        codes[used] = self.texts.take(pa.array(used)).dictionary_encode().indices.to_numpy()
        return codes

    def phrases(self, starts: np.ndarray, length: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """A place and a number for each distinct phrase that starts there, told apart by all its words."""
        own, places = codes[starts], np.arange(len(starts))
        for k in range(length):
            key = own if k == 0 else own * (codes.max(initial=0) + 1) + codes[starts + k]
            _, places, own = np.unique(key, return_index=True, return_inverse=True)
        at = starts[places]
        return at, own, pc.binary_join_element_wise(*[self.texts.take(pa.array(at + k)) for k in range(length)], " ")


def seed_of(lang: str) -> int:
    return zlib.crc32(lang.encode())


def stretches(texts: pa.Array) -> Iterator[np.ndarray]:
    """All bytes of the texts in runs of about CHUNK, cut where a piece ends."""
    for part in slices(texts, CHUNK):
        data, _ = bytes_of(pc.binary_join_element_wise(pc.fill_null(part, ""), "", "\n"))
        while len(data):
            stop = len(data)
            if stop > CHUNK:
                stop = next((s + int(found[-1 if s == 0 else 0]) + 1 for s in range(0, stop, CHUNK)
                             if len(found := np.flatnonzero(KINDS[data[s : s + CHUNK]] == BREAK))), stop)
            yield data[:stop]
            data = data[stop:]


def read(docs: DataFrame, find: Callable[[Words, int], Iterator[dict]], columns: str) -> DataFrame:
    """What ``find`` yields for all words of each language, with the column ``lang``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                for data in stretches(batch["text"].filter(pc.equal(batch["lang"], lang))):
                    for found in find(Words(data), seed_of(lang)):
                        size = len(found["phrase"])
                        yield pa.record_batch({"lang": pa.array([lang] * size, pa.string()), **found})

    return docs.mapInArrow(run, f"lang string, {columns}")


def has(marks: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Whether a filter holds these marks; it may also say so of a few that it doesn't hold."""
    return (held[marks % np.uint64(CELLS)] >> (marks >> np.uint64(58))) & np.uint64(1) == 1


def filter_of(phrases: DataFrame) -> np.ndarray:
    """A filter that holds all (lang, phrase) of a table. It takes CELLS numbers, however many phrases there are."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                own = batch["phrase"].filter(pc.equal(batch["lang"], lang))
                words = Words(bytes_of(pc.binary_join_element_wise(own, "", "\n"))[0])
                first = np.flatnonzero(np.diff(words.piece, prepend=-1))
                sizes = np.diff(np.append(first, words.count))
                for length in np.unique(sizes):
                    marks = words.phrase_marks(seed_of(lang), int(length))[first[sizes == length]]
                    yield pa.record_batch({"cell": (marks % np.uint64(CELLS)).astype(np.int32),
                                           "bits": (np.uint64(1) << (marks >> np.uint64(58))).view(np.int64)})

    held = np.zeros(CELLS, dtype=np.uint64)
    found = phrases.select("lang", "phrase").mapInArrow(cells, "cell int, bits long").groupBy("cell").agg(
        F.bit_or("bits").alias("bits")).toPandas()
    held[found["cell"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return held


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, count) of every single word."""

    def find(words: Words, seed: int) -> Iterator[dict]:
        counts = words.texts.value_counts()
        yield {"phrase": counts.field("values"), "count": counts.field("counts")}

    return read(docs, find, "phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def count_grown(docs: DataFrame, length: int, beginnings: np.ndarray, frequent: np.ndarray) -> DataFrame:
    """(lang, phrase, count) of the phrases that add a frequent word to one of the ``beginnings``."""

    def find(words: Words, seed: int) -> Iterator[dict]:
        size = max(0, words.count - length + 1)
        within = words.piece[:size] == words.piece[length - 1 :][:size]
        starts = np.flatnonzero(within & has(words.phrase_marks(seed, 1)[length - 1 :][:size], frequent)
                                & has(words.phrase_marks(seed, length - 1)[:size], beginnings))
        _, own, phrases = words.phrases(starts, length, words.codes(starts, range(length)))
        yield {"phrase": phrases, "count": np.bincount(own, minlength=len(phrases))}

    return read(docs, find, "phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def count_with_neighbours(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(lang, phrase, count, bound) of the phrases in a filter. A phrase is bound if the same word always comes
    before it, or always after it: then a longer phrase occurs as often."""

    def find(words: Words, seed: int) -> Iterator[dict]:
        for length in range(2, LONGEST + 1):
            size = max(0, words.count - length + 1)
            within = words.piece[:size] == words.piece[length - 1 :][:size]
            starts = np.flatnonzero(within & has(words.phrase_marks(seed, length), wanted))
            if not len(starts):
                continue
            codes = words.codes(starts, range(-1, length + 1))
            at, own, phrases = words.phrases(starts, length, codes)
            order = np.argsort(own, kind="stable")
            groups = np.flatnonzero(np.diff(own[order], prepend=-1))
            found = {"phrase": phrases, "count": np.bincount(own)}
            for name, shift in (("before", -1), ("after", length)):
                there = np.clip(starts + shift, 0, words.count - 1)
                beside = (there == starts + shift) & (words.piece[there] == words.piece[starts])
                near = np.where(beside, codes[there], -1)[order]
                same = np.minimum.reduceat(near, groups)
                same = (same == np.maximum.reduceat(near, groups)) & (same >= 0)
                found[name] = pc.if_else(pa.array(same), words.texts.take(pa.array(np.clip(at + shift, 0, words.count - 1))), "")
            yield found

    def always(side: str) -> Column:
        return (F.min(side) == F.max(side)) & (F.min(side) != "")

    return read(docs, find, "phrase string, count long, before string, after string").groupBy("lang", "phrase").agg(
        F.sum("count").alias("count"), (always("before") | always("after")).alias("bound"))


def collocations(docs: DataFrame) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the WANTED phrases of each language that score highest.

    ``docs`` has (lang, text); a null language is ``und`` and a null text is empty. Letters A-Z are lowered.
    Phrases have 2 to LONGEST words of one piece, between marks that end it, and occur LEAST times or more.
    The cut with the lowest score counts, of equal ones the first. A phrase within a longer one that occurs as
    often is left out. Equal scores are ranked by count, then by the bytes of the phrase. An empty table, or one
    without frequent phrases, gives no rows; repeated documents count each time.
    """
    spark = docs.sparkSession
    use_text_batches(spark)
    folder = fresh_dir(spark, "phrases")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter(F.length("text") > 0)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    words = stored(count_words(docs), "words")
    frequent = words.filter(F.col("count") >= LEAST)
    known = filter_of(frequent)
    total = {r.lang: r.n for r in words.groupBy("lang").agg(F.sum("count").alias("n")).collect()}
    # how much of each language its words below each power of two make up: 64 numbers a language at most
    steps = frequent.groupBy("lang", F.floor(F.log2(F.col("count") + F.lit(0.5))).cast("int").alias("step")).agg(
        F.sum("count").alias("held")).orderBy("lang", "step").collect()
    grown = {lang: LEAST for lang in {r.lang for r in steps}}  # words below this count have been grown
    held: dict[str, int] = dict.fromkeys(grown, 0)
    edge = {}
    for r in steps:
        held[r.lang] += r.held
        if held[r.lang] <= FRONT * total[r.lang] or r.lang not in edge:
            edge[r.lang] = 2 ** (r.step + 1)
    best = None
    for turn, edges in enumerate([edge, dict.fromkeys(edge, 2**62)]):
        active = sorted(grown)
        if not active:
            break
        fronts = spark.createDataFrame([(lang, grown[lang], edges[lang], total[lang]) for lang in active],
                                       "lang string, low long, high long, n long")
        own = docs.filter(F.col("lang").isin(active))
        phrases = frequent.join(fronts, "lang").filter("count >= low AND count < high").select("lang", "phrase", "count")
        levels = []
        for length in range(2, LONGEST + 1):
            counts = count_grown(own, length, filter_of(phrases), known).filter(F.col("count") >= LEAST)
            phrases = stored(counts, f"length-{length}-{turn}")
            levels.append(phrases)
        found = levels[0]
        for level in levels[1:]:
            found = found.union(level)
        parts = F.split("phrase", " ")
        cuts = found.select("lang", "phrase", F.col("count").alias("a"), F.size(parts).alias("size"), F.explode(
            F.sequence(F.lit(1), F.size(parts) - 1)).alias("k")).select(
            "*", F.array_join(F.slice(parts, 1, F.col("k")), " ").alias("left"),
            F.array_join(F.slice(parts, F.col("k") + 1, F.col("size")), " ").alias("right"))
        needed = cuts.select("lang", "phrase").union(cuts.select("lang", "left")).union(cuts.select("lang", "right")).filter(
            F.contains("phrase", F.lit(" "))).distinct()
        exact = stored(count_with_neighbours(own, filter_of(needed)), f"exact-{turn}")
        counts = exact.select("lang", "phrase", "count").union(frequent.select("lang", "phrase", "count"))
        wide = "decimal(38,0)"
        scored = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(
            counts.toDF("lang", "right", "r"), ["lang", "right"]).join(fronts.select("lang", "n"), "lang").withColumn(
            "score", F.expr(f"(CAST(1000 * a AS {wide}) * n) DIV (CAST(l AS {wide}) * r)"))
        lowest = scored.groupBy("lang", "phrase", "a", "n", "size").agg(
            F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        free = exact.select("lang", "phrase", "bound")
        kept = lowest.join(free, ["lang", "phrase"]).filter((F.col("size") == LONGEST) | ~F.col("bound")).select(
            "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        kept = kept if best is None else kept.unionByName(best.drop("rank"))
        best = stored(kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= WANTED), f"best-{turn}")
        last = {r.lang: r.score for r in best.filter(F.col("rank") == WANTED).collect()}
        # what starts with a word of count c scores 1000 * n / c at most; an equal score may still rank higher
        grown = {lang: edges[lang] for lang in active if 1000 * total[lang] // edges[lang] >= max(last.get(lang, 0), 1)}
    if best is None:
        return spark.createDataFrame([], "lang string, rank int, phrase string, a long, l long, r long, n long, score long")
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases that stand out most in all documents, for each language."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))


MINE_DOCUMENTS_SQL = r"""
WITH piece AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
line AS (SELECT lang, list_filter(regexp_split_to_array(piece, '[ \t]+'), lambda w: w <> '') AS ws FROM piece),
gram AS (
  SELECT lang, ws[i : i + m - 1] AS ws, m, count(*) AS f
  FROM line, unnest(range(1, 6)) AS t(m), unnest(range(1, len(ws) - m + 2)) AS u(i)
  GROUP BY ALL HAVING count(*) >= 100),
total AS (SELECT lang, sum(len(ws))::HUGEINT AS n FROM line GROUP BY lang),
cut AS (
  SELECT g.lang, g.ws, g.m, g.f AS a, k, l.f AS l, r.f AS r, n, (1000 * g.f::HUGEINT * n) // (l.f::HUGEINT * r.f) AS score
  FROM gram g, unnest(range(1, g.m)) AS t(k)
  JOIN gram l ON l.lang = g.lang AND l.ws = g.ws[1 : k]
  JOIN gram r ON r.lang = g.lang AND r.ws = g.ws[k + 1 :]
  JOIN total ON total.lang = g.lang),
lowest AS (
  SELECT * FROM cut QUALIFY row_number() OVER (PARTITION BY lang, ws ORDER BY score, k) = 1),
inner_part AS (
  SELECT g.lang, g.ws[i : i + m2 - 1] AS ws, max(g.f) AS f
  FROM gram g, unnest(range(2, g.m)) AS t(m2), unnest(range(1, g.m - m2 + 2)) AS u(i) GROUP BY ALL),
kept AS (
  SELECT c.* FROM lowest c LEFT JOIN inner_part p ON p.lang = c.lang AND p.ws = c.ws WHERE p.f IS NULL OR p.f < c.a)
SELECT lang, CAST(row_number() OVER best AS INTEGER) AS rank, array_to_string(ws, ' ') AS phrase, a, l, r,
       CAST(n AS BIGINT) AS n, CAST(score AS BIGINT) AS score
FROM kept WINDOW best AS (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(ws, ' '))
QUALIFY row_number() OVER best <= 2000
"""
