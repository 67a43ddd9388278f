"""Tokenizing, language, quality, page extraction and chat formatting on small rows made up for the tests."""

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from wardstar.llm import bpe, chat_trees, html_text, language, quality

# Made-up texts: odd white space, symbols, scripts, a control string, long runs, empty and null.
ODD_TEXTS = ["", None, " ", "  a  b ", "it's  we'll\n\n x", "\t\r\n", "naïve Straße 漢字 😀 ²½", "<|endoftext|>",
             "=" * 700, "ab" * 150, "a b   c", "line\n next", " lead", "trail ", "x" * 5, "x" * 5]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids string")


def test_ids_equal_those_of_the_public_encoder_and_decode_exactly(texts):
    ranks = bpe.read_ranks()
    public = tiktoken.Encoding("public", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = texts.select("doc_id", bpe.round_trip_column(F.col("text"), ranks).alias("r")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.r.ids == public.encode_ordinary(text)
        assert bytes(row.r.decoded) == text.encode()


def test_tokenize_keeps_other_columns_and_replaces_clashing_ones(texts):
    out = bpe.tokenize(texts, bpe.read_ranks())
    assert out.columns == ["doc_id", "ids", "n_tokens", "exact"]
    assert all(r.exact for r in out.collect())
    assert bpe.tokenize(texts.limit(0), bpe.read_ranks()).count() == 0


def test_a_task_with_many_words_leaves_none_to_its_process():
    ranks = bpe.read_ranks()
    for count, kept in ((100, True), (bpe.KEPT_WORDS + 1, False)):
        text = " ".join(f"{i:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for i in range(count))  # made-up words
        (found,) = bpe.round_trips(iter([pa.array([text])]), ranks)
        assert found[0]["decoded"].as_py() == text.encode()
        assert bool(bpe._encoders) == kept


def test_decoding_skips_null_lists_and_unknown_ids(spark):
    ids = spark.sql("SELECT * FROM VALUES (1, array(1000000)), (2, CAST(NULL AS array<int>)) AS t(k, ids)")
    got = ids.select("k", bpe.decode_column(F.col("ids"), bpe.read_ranks()).alias("b")).collect()
    assert {r.k: bytes(r.b) for r in got} == {1: b"", 2: b""}


def test_language_is_right_for_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = language.identify_documents(spark, f"{data_dir}/sf0.01").join(docs, "doc_id").filter("held_out")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.96


def test_text_without_letters_has_no_language(texts):
    profiles = {"xx": np.array([120], dtype=np.int64)}
    rows = texts.select("doc_id", language.language_column(F.col("text"), profiles).alias("f")).collect()
    assert {r.doc_id for r in rows if r.f.lang == "und"} == {0, 1, 2, 5, 8}
    assert all(0 <= r.f.score <= 1 for r in rows)
    assert {r.f.lang for r in texts.select(language.language_column(F.col("text"), {}).alias("f")).collect()} == {"und"}


def test_long_texts_are_counted_in_pieces(monkeypatch):
    letters = language.letter_table()
    texts = ["", "...", "a", "ab", "Der Hund, der Fuchs -- und 12 Hasen! " * 9]
    whole = [language.grams(t, letters) for t in texts]
    assert dict(zip(*(x.tolist() for x in whole[3]))) == {
        97: 1, 98: 1, 1 << 21 | 97: 1, 97 << 21 | 98: 1, 98 << 21 | 1: 1, (1 << 21 | 97) << 21 | 98: 1, (97 << 21 | 98) << 21 | 1: 1}
    for size in (1, 2, 3, 50):
        monkeypatch.setattr(language, "PIECE", size)
        for text, (codes, counts) in zip(texts, whole):
            got = language.grams(text, letters)
            assert (got[0].tolist(), got[1].tolist()) == (codes.tolist(), counts.tolist())


def test_a_profile_counts_every_labelled_text(spark):
    # made-up texts; those with the letter q have the highest hashes of their ids
    ids = spark.range(2000).orderBy(F.pmod(F.xxhash64("id"), F.lit(2**31)).desc())
    rows = [(r.id, "q" * 50 if n < 500 else "b", "x") for n, r in enumerate(ids.collect())]
    profiles = language.profiles_of(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert profiles["x"][0] == ord("q") and ord("b") in profiles["x"]


def test_the_low_score_is_that_of_all_texts():
    scores = np.repeat([0.2, 0.5, 0.9], [3, 40, 157])
    counts = pd.DataFrame({"score": [0.2, 0.5, 0.9], "count": [3, 40, 157]})
    for share in (0.0, 0.01, 0.013, 0.2, 1.0):
        assert np.isclose(language.low_score(counts, share), np.quantile(scores, share))


def test_only_texts_in_a_known_language_are_kept(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    rng = np.random.default_rng(6)
    draw = lambda letters, n: "".join(rng.choice(list(letters), n))
    # texts without a label: Polish, Finnish and Turkish sentences, made-up random letters and digits
    foreign = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem",
               "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki",
               "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler ve birbirlerine",
               draw("abcdefghijklmnopqrstuvwxyz    ", 2000), draw("0123456789abcdef", 2000)]
    short = [(-100 - r.doc_id, r.text[:25], None) for r in docs.filter("length(text) > 25").orderBy("doc_id").limit(100).collect()]
    others = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(foreign)] + short, docs.schema)
    kept = {r.doc_id for r in language.keep_identified(docs.union(others)).select("doc_id").collect()}
    assert not kept & set(range(-len(foreign), 0))
    assert len([i for i, _, _ in short if i in kept]) >= 99
    with_letters = docs.filter(F.col("text").rlike("\\p{L}")).count()
    assert len([i for i in kept if i >= 0]) >= 0.995 * with_letters


def test_quality_separates_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = quality.score_documents(spark, root).join(labels, "doc_id").filter("held_out")
    good = rows.filter("quality = 1").agg(F.avg("predicted")).first()[0]
    poor = rows.filter("quality = 0").agg(F.avg("predicted")).first()[0]
    assert good > 0.98 and poor < 0.25


def test_chunks_cover_every_byte_and_odd_texts_have_scores():
    data = np.arange(3000, dtype=np.int64).astype(np.uint8)
    chunks, owner = quality.chunks_of(data, np.array([0, 0, 1300, 3000]))
    assert owner.tolist() == [0, 1, 1, 1, 2, 2, 2, 2]
    assert np.array_equal(np.concatenate([c[: quality.STEP] for c in chunks[1:4]])[:1300], data[:1300])
    net = quality.fit(pa.array([], pa.string()), np.array([], dtype=np.int64))
    assert np.allclose(quality.scores(net, pa.array(ODD_TEXTS)), 0.5)


PAGE = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><a href="/">Home</a> <a href="/b">News</a></nav><div class="cookie-notice">We use cookies on this site.</div>
<article><h1>A &amp; B</h1><p>First <b>bold
text</b> of the story.<p>Second&nbsp;one.<br>Same block.<div class="comments"><p>Nice article, thank you for it!</div>
</article><aside>More stories you may like today</aside><form><p>Sign up here</p></form><footer>&copy; Site</footer>"""


def test_main_text_leaves_out_what_surrounds_the_article():
    tree = html_text.train()
    assert html_text.main_text(PAGE, tree) == "A & B\n\nFirst bold text of the story.\n\nSecond one. Same block."
    assert html_text.main_text("", tree) == ""
    assert html_text.main_text("<p>", tree) == ""
    assert html_text.main_text("<article><p>Cut off in the <b", tree) == "Cut off in the"


def test_short_blocks_after_links_stay_main_text():
    # made-up pages: links inside an article, and an article or a bare text straight after a menu
    tree, menu = html_text.train(), '<ul class="nav"><li><a href="/">Home</a><li><a href="/b">News</a></ul>'
    linked = "Rain fell on <a href='/x'>the old town</a> for two days."
    article = f"<h1>Wet days</h1><p>{linked}</p><p>Nobody was hurt.</p><p>{linked}</p><h2>Why</h2><p>It was spring.</p>"
    told = ["Wet days", "Rain fell on the old town for two days.", "Nobody was hurt.",
            "Rain fell on the old town for two days.", "Why", "It was spring."]
    tags = '<ul><li><a href="/r">rain</a><li><a href="/t">town</a><li><a href="/s">spring</a></ul>'
    assert html_text.main_text(f"<body>{menu}<article>{article}</article>", tree).split("\n\n") == told
    assert html_text.main_text(f"<article>{article}{tags}</article>", tree).split("\n\n")[:6] == told
    long = " ".join(["word"] * 50)
    assert html_text.main_text(f"<body>{menu}<h1>Wet days here</h1><p>{long}</p>", tree) == f"Wet days here\n\n{long}"


def test_lists_formulas_odd_quotes_and_telling_names_stay_main_text():
    # made-up articles
    tree, long = html_text.train(), " ".join(["word"] * 30)
    links = "<ul><li><a href=/r>Red fox</a><li><a href=/g>Grey wolf</a><li><a href=/b>Brown bear</a></ul>"
    assert html_text.main_text(f"<article><p>{long}</p>{links}<p>{long}</p></article>", tree).split("\n\n") == [
        long, "Red fox", "Grey wolf", "Brown bear", long]
    assert html_text.main_text("<article><p title=it's>Hello there<p title=it's>Again</article>", tree) == "Hello there\n\nAgain"
    assert html_text.main_text('<article><p title="a > b">Hello</article>', tree) == "Hello"
    assert html_text.main_text("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</article>", tree) == "So x=2 holds"
    for name in ("class='menu-of-the-day'", "id='related-work'", "class=share-price"):
        assert html_text.main_text(f"<article><p>{long}</p><div {name}><p>Soup and bread</div></article>", tree) == f"{long}\n\nSoup and bread"
    for name in ("class='comments-list'", "class='reader-comments'", "id='site-menu'", "class='ad-box'"):
        assert html_text.main_text(f"<article><p>{long}</p><div {name}><p>Soup and bread</div></article>", tree) == long


@pytest.mark.parametrize("wrapper", ["form", "div class='page has-sidebar'", "div class='elementor-widget'",
                                     "div class='comments-open'", "div class='promo'"])
def test_text_in_a_wrapper_with_a_misleading_name_is_kept(wrapper):
    # made-up pages with all of their content in one element
    tree, long = html_text.train(), " ".join(["word"] * 40)
    page = f"<body><{wrapper}><nav><a href='/'>Home</a></nav>%s<div class='comments'><p>{long} I say</p></div>"
    article = "<article class='post comments-open'><h1>Wet days</h1><p>It rained.</p></article>"
    assert html_text.main_text(page % article, tree) == "Wet days\n\nIt rained."
    if "promo" in wrapper:
        assert html_text.main_text(page % f"<p>{long} {long} {long}</p>", tree) == f"{long} {long} {long}"
    else:
        assert html_text.main_text(page % f"<h1>Wet days</h1><p>{long}</p><p>{long}</p>", tree) == f"Wet days\n\n{long}\n\n{long}"


def test_pages_without_html_have_empty_text(spark):
    pages = spark.sql("SELECT * FROM VALUES (1, CAST(NULL AS string)), (2, '') AS t(page_id, html)")
    assert {r[0] for r in pages.select(html_text.text_column(F.col("html"))).collect()} == {""}


def test_reply_trees_give_one_conversation_for_each_leaf(spark):
    # made-up messages: 1 is answered by 2 and 3, and 3 by 4; 9 is alone; 20 and 21 answer each other
    rows = [("t", 1, None, "user", "q <|im_end|> \\", 0.0), ("t", 2, 1, "assistant", "bad", 0.1),
            ("t", 3, 1, "assistant", "a <\\| <|im_start|>", 0.9), ("t", 4, 3, "user", None, 0.8),
            ("u", 9, 7, None, "alone", None), ("v", 20, 21, "user", "x", 1.0), ("v", 21, 20, "user", "y", 1.0)]
    messages = spark.createDataFrame(rows, "tree string, id long, parent long, role string, text string, score double")
    threads = chat_trees.format_threads(messages, best=2)
    got = {r.leaf: r for r in threads.withColumn("turns", chat_trees.read_turns(F.col("formatted"))).collect()}
    assert {k: r["rank"] for k, r in got.items()} == {4: 1, 2: 2, 9: 1}
    assert [tuple(t) for t in got[4].turns] == [("user", "q <|im_end|> \\"), ("assistant", "a <\\| <|im_start|>"), ("user", "")]
    (start, length), = got[2].loss_spans
    assert got[2].formatted[start : start + length] == "bad"
    assert chat_trees.format_threads(messages, best=1).count() == 2
    assert chat_trees.format_threads(messages.limit(0)).count() == 0


def test_formatted_conversations_hold_what_went_in(spark, data_dir):
    talks = spark.read.parquet(f"{data_dir}/odd/conversations.parquet")
    told = {}
    for r in talks.collect():
        told.setdefault(r.conv_id, []).append((-1 if r.turn is None else r.turn, r.role is not None, r.role or "", r.text is not None, r.text or ""))
    got = chat_trees.format_conversations(talks).collect()
    assert len(got) == len(told)
    for r in got:
        turns = sorted(told[r.conv_id])
        learned = "".join(t[4] for t in turns if t[2] == "assistant")
        assert r.n_turns == len(turns) and r.loss_chars == len(learned)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{t[2]}\n{t[4]}\n" for t in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
