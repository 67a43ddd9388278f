"""Packing: every id once, limits kept, little padding, and the tokenizer's own ids."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardstar.llm import packing

# made-up texts with odd white space, marks, case and letters
TEXTS = ["It's the dog's 'tail'! (\"word\")--don't; 3.14 a1b2 'sad", "L'ÉTÉ d’après : 今天 é İstanbul ΣΣ x́",
         "<|endoftext|> a<|startoftext|>b", "  tabs\tand\r\nlines \x0b ", "", None, "!'s ('ve) ''re", "?́ á. \U0001f600's \x85 \x1f"]


def test_words_have_the_tokenizers_ids():
    definition = packing.read_tokenizer()
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    texts = TEXTS + [" ".join(t or "" for t in TEXTS) * 40]
    for _ in range(2):
        ids, counts = packing.WordEncoder(definition).encode(pa.array(texts))
        expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert counts.tolist() == list(map(len, expected))
        assert ids.tolist() == [i for own in expected for i in own]


def sequences(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.sequence_id].append(r)
    return {k: sorted(v, key=lambda r: r.offset) for k, v in found.items()}


def test_documents_are_packed_whole_and_without_padding(spark):
    rng = np.random.default_rng(1)
    texts = TEXTS + [" ".join(["word"] * int(n)) for n in rng.integers(0, 5000, 300)] + ["long " * 400_000] + [""] * 700
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("ids", F.lit("clash"))
    rows = packing.pack_texts(docs, packing.read_tokenizer()).collect()
    plain = Tokenizer.from_str(packing.read_tokenizer())
    plain.encode_special_tokens = True
    own = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.id, r.start)):
        assert r.start == len(own[r.id])
        own[r.id] += np.frombuffer(r.ids, "<u4").tolist()
        assert r.ids
    assert len(own) == len(texts)
    for i in [*range(len(TEXTS)), 100, len(texts) - 1]:
        assert own[i] == [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 1]
    assert all(r.whole == len(own[r.id]) for r in rows)
    full = 0
    for pieces in sequences(rows).values():
        sizes = [len(p.ids) // 4 for p in pieces]
        assert [p.offset for p in pieces] == (np.cumsum(sizes) - sizes).tolist()
        assert len(pieces) <= 128 and sum(sizes) <= 2048 and sum(sizes).bit_count() == 1
        full += sum(sizes) == 2048
    assert full > 0.9 * sum(map(len, own.values())) / 2048
    assert packing.pack_texts(docs.limit(0), packing.read_tokenizer()).count() == 0


def test_instruction_examples_stay_whole_within_all_limits(spark):
    rng = np.random.default_rng(5)
    limits = packing.Limits(tokens=1000, segments=6, loss=300)
    # made-up examples: short ones with much loss, long ones with little, and two that fit nowhere
    rows = [(i, np.arange(n, dtype="<u4").tobytes(), int(n * share)) for i, (n, share) in enumerate(
        [(int(rng.integers(10, 120)), 0.8) if i % 2 else (int(rng.integers(100, 600)), 0.1) for i in range(900)])]
    rows += [(1000, np.zeros(1001, "<u4").tobytes(), 0), (1001, np.zeros(400, "<u4").tobytes(), 301), (1002, b"", 0), (1003, None, 0)]
    got = packing.pack(spark.createDataFrame(rows, "id long, ids binary, loss int").coalesce(1), limits).collect()
    assert sorted(r.id for r in got) == [*range(900), 1000, 1001]
    assert {r.id for r in got if r.sequence_id is None} == {1000, 1001}
    given = {i: (ids, loss) for i, ids, loss in rows}
    assert all(bytes(r.ids) == given[r.id][0] and r.start == 0 for r in got)
    packed = sequences(r for r in got if r.sequence_id is not None)
    for pieces in packed.values():
        assert sum(len(p.ids) for p in pieces) <= 4000 and len(pieces) <= 6
        assert sum(given[p.id][1] for p in pieces) <= 300
    least = max(sum(len(r[1]) / 4 for r in rows[:900]) / 1000, 900 / 6, sum(r[2] for r in rows[:900]) / 300)
    assert len(packed) <= 1.1 * least + 1
