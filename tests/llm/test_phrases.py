"""Phrases against a plain count of all of them, and against SQL over the documents."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from wardstar.llm import phrases

SCHEMA = "doc_id long, lang string, text string"


def brute_force(rows, least, wanted):
    import re

    found = []
    for lang in {lang or "und" for _, lang, _ in rows}:
        counts = Counter()
        for _, own, text in rows:
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split("[.,;:!?\n-\r]", lower) if (own or "und") == lang else ():
                words = [w for w in re.split("[ \t]+", piece) if w]
                counts.update(tuple(words[i : i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
        n = sum(c for p, c in counts.items() if len(p) == 1)
        frequent = {p: c for p, c in counts.items() if len(p) > 1 and c >= least}
        within = {q[i : i + m] for q, c in frequent.items() for m in range(2, len(q)) for i in range(len(q) - m + 1)
                  if frequent[q[i : i + m]] <= c}
        scored = []
        for p, a in frequent.items():
            score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            if p not in within:
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:wanted], 1)]
    return sorted(found)


@pytest.mark.parametrize("wanted", [12, 1000])
def test_phrases_equal_a_plain_count(spark, monkeypatch, wanted):
    monkeypatch.setattr(phrases, "LEAST", 4)
    monkeypatch.setattr(phrases, "WANTED", wanted)
    monkeypatch.setattr(phrases, "CHUNK", 3000)
    rng = np.random.default_rng(3)
    # made-up texts of frequent and rare words, with fixed phrases, odd white space and marks
    fixed = ["red fox jumps over it", "red fox jumps", "New York", "é è  à", "of the red", "x y x y x y"]
    rows = []
    for i in range(300):
        words = [f"w{int(w)}" for w in rng.zipf(1.4, 40) if w < 300]
        for _ in range(4):
            words.insert(int(rng.integers(len(words) + 1)), fixed[int(rng.integers(len(fixed)))])
            words.insert(int(rng.integers(len(words) + 1)), str(rng.choice([".", ",\n", "\t", "W1", "?!"])))
        rows.append((i, [None, "en", "fr", "en"][i % 4], " ".join(words)))
    rows += [(900, "en", None), (901, "de", ""), (902, None, " . \x0b\x0c "), (903, "fr", "long " * 2000 + ". short"), (903, "xx", "a")]
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 4, wanted)
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_match_sql(spark, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/sf0.1/documents.parquet')")
    expected = con.execute(phrases.MINE_DOCUMENTS_SQL).fetchall()
    assert expected
    assert sorted(map(tuple, phrases.mine_documents(spark, f"{data_dir}/sf0.1").collect())) == sorted(expected)


def test_stretches_end_with_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 10)
    texts = pa.array(["a b c d e f g h i j k l m n", "a. b", None, "aa bb. cc dd. ee ff. gg"])
    parts = [bytes(p).decode() for p in phrases.stretches(texts)]
    assert "".join(parts) == "".join((t or "") + "\n" for t in texts.to_pylist())
    assert all(p[-1] in ".\n" for p in parts)
