"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language in order. A document's own
list is compared with each profile: every n-gram adds how far out of place it is, and one that
the profile lacks adds the greatest distance. The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.llm.columns import free_name
from wardstar.llm.sampling import not_in_fold
from wardstar.llm.text_bytes import use_text_batches

PROFILE = 400  # n-grams in a profile and in a document's list
PIECE = 500_000  # letters whose n-grams are counted at once
EDGE = 1  # stands for the edge of a word; no letter has this code point
UNKNOWN = "und"
LENGTHS = (5, 10, 20, 40, 80, 160, 320, 640, 1280, 10**9)  # characters of labelled texts that are scored
NEAR = 0.7  # of the score that 99 in 100 labelled texts reach, what a text in a known language reaches at least


def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def grams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the 1- to 3-letter n-grams of a text. A word's edge counts as a letter
    (``EDGE``) at either end of an n-gram; no n-gram reaches across it.

    Long texts are counted in pieces of ``PIECE`` letters, each with the two letters that follow it."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    edge = np.array([EDGE], np.uint32)
    points = np.concatenate([edge, np.where(letters[points], points, edge), edge])
    points = points[np.concatenate([[True], (points[1:] != EDGE) | (points[:-1] != EDGE)])]
    found = []
    for start in range(0, len(points), PIECE):
        piece = points[start : start + PIECE + 2].astype(np.int64)
        single = piece[:PIECE]
        pairs = (piece[:-1] << 21) | piece[1:]
        triples = ((pairs[:-1] << 21) | piece[2:])[piece[1:-1] != EDGE]
        found.append(np.unique(np.concatenate([single[single != EDGE], pairs[:PIECE], triples]), return_counts=True))
    if len(found) == 1:
        return found[0]
    codes, place = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
    counts = np.zeros(len(codes), np.int64)
    np.add.at(counts, place, np.concatenate([n for _, n in found]))
    return codes, counts


def top_grams(codes: np.ndarray, counts: np.ndarray, keep: int = PROFILE) -> np.ndarray:
    """The most frequent codes, most frequent first; ties go to the smaller code."""
    if len(codes) > keep:
        least = np.partition(counts, len(counts) - keep)[len(counts) - keep]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.lexsort((codes, -counts))][:keep]


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A profile for each label of (text, label) rows, from the n-grams of all their texts. The counting is
    distributed: each task sends its sums, and only the profiles reach the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, totals = letter_table(), {}
        for rows in batches:
            for label, texts in rows.dropna().groupby("label")["text"]:
                mine = totals.setdefault(label, {})
                # no n-gram reaches across a line break, so texts joined by one have the n-grams that each has
                for code, n in zip(*(x.tolist() for x in grams("\n".join(texts), letters))):
                    mine[code] = mine.get(code, 0) + n
        for label, mine in totals.items():
            yield pd.DataFrame({"label": label, "code": list(mine), "n": list(mine.values())})

    counted = labelled.select("text", F.col("label").cast("string").alias("label")).mapInPandas(
        count, "label string, code long, n long")
    sums = counted.groupBy("label", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("n"), "code"))
    profiles: dict[str, list[int]] = {}
    for row in sums.withColumn("place", place).filter(F.col("place") <= PROFILE).orderBy("label", "place").collect():
        profiles.setdefault(row["label"], []).append(row["code"])
    return {label: np.array(codes, dtype=np.int64) for label, codes in profiles.items()}


def language_column(text: Column, profiles: dict[str, np.ndarray], least: np.ndarray | None = None) -> Column:
    """struct(lang, score, grams) of a text; grams is the length of its own list. A null text or one without
    a letter is ``und`` with score 0; so is every text if there are no profiles. The score is 1 minus the
    distance to the nearest profile over the greatest possible distance; ties go to the first language in
    code order. With ``least`` (a score for each length of the list), a text below it is ``und`` too."""
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
    places = np.full((len(names), len(known) + 1), -2 * PROFILE)  # of each known n-gram in each profile; the last is no n-gram
    for own, name in zip(places, names):
        own[np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def nearest(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = letter_table()
        for batch in texts:
            langs, scores, sizes = [], [], []
            for value in batch:
                top = top_grams(*grams(value.as_py() or "", letters))
                lang, score = UNKNOWN, 0.0
                if len(top) and names:
                    at = np.minimum(np.searchsorted(known, top), len(known) - 1)
                    at = np.where(known[at] == top, at, len(known))
                    # an n-gram that a profile lacks is further out of place than any other, which counts as PROFILE
                    away = np.minimum(np.abs(places[:, at] - np.arange(len(top))), PROFILE).sum(axis=1)
                    best = int(np.argmin(away))
                    score = 1.0 - float(away[best]) / (PROFILE * len(top))
                    if least is None or score >= least[len(top)]:
                        lang = names[best]
                langs.append(lang)
                scores.append(score)
                sizes.append(len(top))
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(sizes, pa.int32())],
                names=["lang", "score", "grams"])

    # marked as not deterministic so that a filter on the result does not compute it a second time
    return F.arrow_udf(nearest, "lang string, score double, grams int").asNondeterministic()(text)


def least_scores(texts: DataFrame, profiles: dict[str, np.ndarray]) -> np.ndarray:
    """For each length of a text's n-gram list, the score below which its language isn't a known one.

    All labelled texts are scored whole and cut to ``LENGTHS``, since short texts score differently from long
    ones. Lengths within a factor of two share a bound; one that no labelled text has takes the lowest of the
    others. The driver gets the number of texts for each such group and score, to four decimals.
    """
    pieces = texts.select(F.explode(F.array_distinct(F.array(
        *[F.substring("text", 1, n) for n in LENGTHS]))).alias("text"))
    scored = pieces.select(language_column(F.col("text"), profiles).alias("f")).filter("f.grams > 0")
    group = F.length(F.bin("f.grams")) - 1  # the whole part of the binary logarithm
    counts = scored.groupBy(group.alias("size"), F.round("f.score", 4).alias("score")).count().toPandas()
    bounds = {size: NEAR * low_score(own.sort_values("score")) for size, own in counts.groupby("size")}
    return np.array([bounds.get(max(1, n).bit_length() - 1, min(bounds.values(), default=0.0)) for n in range(PROFILE + 1)])


def low_score(counts: pd.DataFrame, share: float = 0.01) -> float:
    """The score that this share of texts is below, from the number of texts (count) at each rising score."""
    at, ends = share * (counts["count"].sum() - 1), counts["count"].cumsum()
    low, high = (counts["score"].iloc[np.searchsorted(ends, place, "right")] for place in (np.floor(at), np.ceil(at)))
    return float(low + (at - np.floor(at)) * (high - low))


def labelled_texts(docs: DataFrame, eligible=None) -> DataFrame:
    """(text, label) of every document that carries a language."""
    use_text_batches(docs.sparkSession)
    rows = docs if eligible is None else docs.filter(eligible(F.col("doc_id")))
    return rows.filter(F.col("lang").isNotNull()).select("text", F.col("lang").alias("label"))


def profiles_of(docs: DataFrame, eligible=None) -> dict[str, np.ndarray]:
    """Profiles learned from all documents that carry a language."""
    return learn_profiles(labelled_texts(docs, eligible))


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    eligible = not_in_fold(4, 2)
    found = language_column(F.col("text"), profiles_of(docs, eligible))
    return docs.select("doc_id", "text").select("doc_id", found.alias("found")).select(
        "doc_id", (~eligible(F.col("doc_id"))).alias("held_out"), F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents in one of the languages that ``docs`` has labels for: text with letters, and about as
    near to a profile as labelled texts of its length are. Columns and their order stay, and so do repeated ids."""
    profiles = profiles_of(docs)
    least = least_scores(labelled_texts(docs), profiles)
    found = free_name(docs, "_found")
    return docs.withColumn(found, language_column(F.col("text"), profiles, least)).filter(
        F.col(found).lang != UNKNOWN).select(*docs.columns)
