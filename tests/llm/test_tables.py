"""Sharding, near duplicates, mixing and search against brute force on small rows."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardstar.llm import embedding_dedup, minhash_dedup, mixing, sharding, vector_search
from wardstar.llm.components import components
from wardstar.session import fresh_dir


def test_shards_are_even_and_places_have_no_gaps(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    rows = sharding.shard_documents(spark, f"{data_dir}/odd").collect()
    sizes = {r.doc_id: len((r.text or "").encode()) + 8 for r in docs.collect()}
    assert {r.doc_id: r.size for r in rows} == sizes
    load, places = np.zeros(24), {}
    for r in rows:
        load[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.slot)
    assert load.max() - load.min() < 0.01 * load.mean()
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_a_new_map_moves_few_slots(spark):
    slots = spark.range(2000).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 7 + 100).alias("bytes"))
    first = sharding.assign_slots(slots, 10).cache()
    grown = sharding.assign_slots(slots, 11, first).withColumnRenamed("shard", "now")
    moved = first.join(grown, "virtual_slot").filter("shard <> now")
    assert 0.05 < moved.count() / 2000 < 0.12
    assert {r.now for r in moved.select("now").distinct().collect()} == {10}
    assert sharding.assign_slots(slots.limit(0), 3).count() == 0


def test_a_later_run_edits_the_stored_map(spark):
    records = spark.range(3000).select("id", F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    maps = f"{fresh_dir(spark, 'maps')}/slots"
    first, same, grown = [{r.id: r.shard for r in sharding.shard_records(records, n, "id", "text", 256, maps).collect()}
                          for n in (8, 8, 9)]
    assert first == same and sharding.newest_map(spark, maps)[0] == 3
    moved = [i for i in first if first[i] != grown[i]]
    assert 0 < len(moved) < 0.2 * len(first) and set(grown.values()) == set(range(9))


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (2, 1), (300, 200)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 160), 100), 200: 200, 300: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: crowds of near copies, equal and scaled ones, and unusable ones."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [(centres[i % 40] + rng.normal(0, 0.01 + 0.15 * (i % 3), 16)).tolist() for i in range(600)]
    rows += [rows[0], [2 * x for x in rows[1]], [0.0] * 16, None, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    return [(i, v, None if i % 50 == 49 else i % 2) for i, v in enumerate(rows)]


def usable(v):
    return v is not None and None not in v and np.isfinite(v).all() and any(v)


def test_vector_links_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 100)
    df = spark.createDataFrame(vectors, "id long, vector array<double>, label int")
    got = {r.id: r for r in embedding_dedup.near_duplicates(df, 0.93).collect()}
    assert len(got) == len(vectors)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in vectors if usable(v) and label is not None}
    links = {i: [j for j in unit if i != j and vectors[i][2] == vectors[j][2] and unit[i] @ unit[j] >= 0.93] for i in unit}
    smallest = {i: i for i, _, _ in vectors}
    for _ in range(len(vectors)):
        new = {i: min([smallest[i], *(smallest[j] for j in links.get(i, []))]) for i in smallest}
        if new == smallest:
            break
        smallest = new
    for i, row in got.items():
        assert (row.n_links, row.component_id, row.kept) == (len(links.get(i, [])), smallest[i], smallest[i] == i)


@pytest.mark.parametrize("asking", [8192, 7])
def test_search_ranks_by_exact_products_and_breaks_ties_by_id(spark, vectors, monkeypatch, asking):
    monkeypatch.setattr(vector_search, "ASKING", asking)
    df = spark.createDataFrame(vectors, "id long, vector array<double>, label int")
    got = vector_search.search(df, lambda i: i % 20 == 0, 7).collect()
    fit = {i: np.array(v) for i, v, _ in vectors if usable(v)}
    for q in (i for i in fit if i % 20 == 0):
        best = sorted(((-(fit[q] * v).sum(), i) for i, v in fit.items() if i != q))[:7]
        mine = sorted((r["rank"], r.id) for r in got if r.query_id == q)
        assert [i for _, i in mine] == [i for _, i in best]
    few = vector_search.search(df.limit(3), lambda i: i == 0, 7).collect()
    assert len(few) == 2
    assert vector_search.search(df.limit(0), lambda i: i == 0, 7).count() == 0


def test_search_recall_with_a_third_of_the_vectors_in_one_crowd(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(20_000, 32))
    points[::3] = points[0] + 0.2 * rng.normal(size=points[::3].shape)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ids, found = np.arange(len(points)), {}
    rows = spark.createDataFrame(pd.DataFrame({"id": ids, "vector": points.tolist()}))
    for r in vector_search.search(rows, lambda i: i % 20 == 0, 20).collect():
        found.setdefault(r.query_id, set()).add(r.id)
    hits = []
    for i in np.flatnonzero(ids % 20 == 0):
        near = points @ points[i]
        near[i] = -np.inf
        hits.append(len(found[ids[i]] & set(ids[np.argsort(-near)[:20]].tolist())) / 20)
    assert np.mean(hits) >= 0.9


def shingles(text):
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_of_made_up_texts(spark):
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))
    texts = []
    for _ in range(30):
        base = [word() for _ in range(120)]
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 30):
            copy = list(base)
            for at in rng.choice(120, edits, replace=False):
                copy[at] = word()
            texts.append(" ".join(copy))
    odd = [None, None, "", "", "one", "one", "!!", "two words"]
    rows = list(enumerate([*texts, *odd]))
    got = {r.doc_id: r.class_id for r in minhash_dedup.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string").withColumn("bands", F.lit("clash"))).collect()}
    sets = [shingles(t) for t in texts]
    for i in range(len(texts)):
        group = i - i % 5
        alike = len(sets[i] & sets[group]) / len(sets[i] | sets[group])
        if alike > 0.84:
            assert got[i] == group
        elif alike < 0.6:
            assert got[i] == i
    n = len(texts)
    assert [got[n + i] - n for i in range(8)] == [0, 1, 2, 2, 4, 4, 6, 7]
    assert minhash_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_copies_in_other_quotes_or_capitals_share_their_shingles():
    # made-up sentences with their typographic, capital and edited copies
    french = "L'été d'après, l'élève n'a qu'un rêve - s'en aller \"très loin\" d'ici, où l'eau est à côté."
    typographic = french.replace("'", "\u2019").replace(" - ", "\u00a0\u2014 ").replace('"', "\u201c")
    chinese = "今天天气很好我们一起去公园散步然后回家吃饭"
    found = minhash_dedup.shingles_of(pa.array([french, typographic, french.upper(), chinese, chinese[:-1] + "水", "\u2014 \u2026"]))
    sets = [set(keys.tolist()) for keys in np.split(found.keys, np.cumsum(found.sizes)[:-1])]
    assert len(sets[0]) == 20 and sets[0] == sets[1] == sets[2]
    assert len(sets[3]) == len(chinese) - 4 and len(sets[3] & sets[4]) == len(chinese) - 5
    assert not sets[5]


def test_links_around_a_document_are_found_in_every_block_and_part(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK", 3_000)
    words = [f"w{i}" for i in range(400)]
    # made-up texts that slide along a list of words: only neighbours are similar
    texts = [" ".join(words[i * 5 : i * 5 + 100]) for i in range(40)]
    sets = [shingles(t) for t in texts]
    alike = lambda i, j: len(sets[i] & sets[j]) / len(sets[i] | sets[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs = spark.createDataFrame([(0, i) for i in range(1, 40)], "a long, b long")
    idf = np.ones(minhash_dedup.CELLS, np.float32)
    scored = minhash_dedup.similarities(pairs, docs, idf)
    assert all(abs(r.similarity - alike(0, r.b)) < 1e-9 and r.size == len(texts[r.b]) for r in scored.collect())
    links = [tuple(r) for r in minhash_dedup.further_links(scored, docs, idf).select("a", "b").collect()]
    assert all(a < b for a, b in links)
    reached, todo = {0}, [0]
    near = [(0, i) for i in range(1, 40) if alike(0, i) >= 0.8]
    while todo:
        at = todo.pop()
        for a, b in links + near:
            for other in {a, b} - {at} if at in (a, b) else ():
                if other not in reached:
                    reached.add(other)
                    todo.append(other)
    assert reached == set(range(40))


def test_mix_meets_its_targets(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = mixing.mix_documents(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == docs.count() and all(r.rate >= 0 for r in rows)
    total = sum(r.tokens for r in rows)
    for domain, share in mixing.TARGETS.items():
        assert abs(sum(r.tokens * r.rate * r.domain_shares[domain] for r in rows) / total - share) < 0.001
    clashing = docs.withColumns({c: F.lit("kept") for c in ("_posterior", "_copies", "_time")})
    mixed = mixing.remix(clashing)
    assert mixed.columns == clashing.columns
    assert mixed.select("_posterior", "_copies", "_time").distinct().collect() == [("kept", "kept", "kept")]
    assert mixed.count() == sum(r.copies for r in rows)
    assert mixing.remix(docs.limit(0)).count() == 0
