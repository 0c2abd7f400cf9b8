"""Small tables made up for these tests, with null, empty, repeated and very long texts."""

import os
import zlib
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from ridedemand.llm import articles, chat, decontaminate, mixing, quality, secret_scan, simhash, sketches, token_files, toxicity
from ridedemand.llm.articles import extract_articles
from pyspark.sql import functions as F

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak near the river bank"
SCHEMA = "doc_id long, text string, source string, key int, part string, size int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "ab"[i % 2], 1, "x", 5) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, [PROSE, PROSE, None, "", " \n", PROSE.replace("owls", "cats"), "word " * 30_000, "é ß 'll 12 <|endoftext|> \x1c a"])


def test_near_duplicate_groups_equal_brute_force(spark, odd):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(odd).collect()}
    group = {i: i for i in found}
    for _ in group:
        for a, b in combinations(sorted(found), 2):
            if ((found[a].fp ^ found[b].fp) & (2**64 - 1)).bit_count() <= simhash.DISTANCE:
                group[a] = group[b] = min(group[a], group[b])
    assert len(found) == 8 and {i: r.component_id for i, r in found.items()} == group
    assert simhash.near_duplicate_groups(odd.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    other = "rain fell all night on the tin roof of the small station while nobody waited for the last train to the coast"
    docs = spark.createDataFrame([(1, PROSE), (1, other), (None, other.upper()[::-1]), (0, PROSE), (None, PROSE)], "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, PROSE), (1, other), (0, other.upper()[::-1])])


def test_only_texts_with_benchmark_passages_go(spark, tmp_path):
    spark.createDataFrame([(7, PROSE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    held = f"Before it. {PROSE} After it."
    rows = [(1, "a clean text"), (1, held), (None, held), (None, "another clean text"), (2, None), (3, ""), (4, held)]
    kept = corpus_pipeline.without_benchmark(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert kept.columns == ["doc_id", "text"]
    assert {tuple(r) for r in kept.collect()} == {r for r in rows if r[1] != held}


def test_links_of_close_fingerprints_are_complete(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-2**62, 2**62, 60)
    values = {int(b) ^ sum(1 << int(k) for k in rng.choice(60, n, replace=False)) for b in base for n in (0, 2, 4, 5)}
    want = {(min(a, b), max(a, b)) for a, b in combinations(values, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    got = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()
    assert {(r.a, r.b) for r in got} == want and len(got) == len(want)


def test_encoding_by_pieces_equals_the_tokenizer():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, whole = token_files.TextEncoder(path, most=3), Tokenizer.from_file(path)
    for text in [PROSE, "", "\u039f\u0394\u039f\u03a3 \u0130x e\u0301\u00e9", "a\x1cb", "a\u0558B a\U000323c0B", "it's 42_x\u200dy\x7f", "a\u0898\u0301 \u1dfa\u0323e\u0898", "a\u2003b\u3000\u0301", "b<|endoftext|>c"]:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes(), text


def test_token_files_round_trip(spark, odd, tmp_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    token_files.write_tokens(odd, f"{tmp_dir}/tokens", path)
    rows = {r.doc_id: r for r in token_files.read_tokens(spark, f"{tmp_dir}/tokens").collect()}
    start = 0
    for r in odd.orderBy("doc_id").collect():
        ids = Tokenizer.from_file(path).encode(r.text or "", add_special_tokens=False).ids + [2]
        assert (rows[r.doc_id].start, np.frombuffer(rows[r.doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *(2**k for k in range(30))])
    lengths = token_files.code_lengths(counts).astype(int)
    assert lengths[0] == 0 and lengths.max() <= 16 and sum(2.0 ** -n for n in lengths[1:]) == 1


def test_mix_meets_targets(spark):
    docs = documents(spark, ["w " * (k % 7 + 1) for k in range(400)] + [None, ""])
    rows = mixing.draws(docs).select("*", (F.size("shards") * F.col("size")).alias("taken")).collect()
    assert len(rows) == 402 and all(r.taken <= 2 * r.size for r in rows)
    for source in "ab":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 7
    assert mixing.mix(docs).columns == docs.columns and mixing.draws(docs.limit(0)).count() == 0


def test_shard_quotas_add_up():
    tree = mixing.split_quotas(np.array([100, 7, 0, 33]), 16)
    assert tree.sum(0).tolist() == [100, 7, 0, 33] and np.ptp(tree.sum(1)) <= 1


def test_benchmark_passages_with_edits(spark):
    items = spark.createDataFrame([(1, PROSE), (2, None), (3, "")], "item_id long, text string")
    docs = documents(spark, ["intro " + PROSE + " end", PROSE.replace("owls", "cats"), "the river and the old dog", None, ""])
    assert {(r.doc_id, r.item_id, r.edits) for r in decontaminate.passages(docs, items).collect()} == {(0, 1, 0), (1, 1, 1)}
    assert decontaminate.passages(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_between_benchmark_words():
    words = [f"w{k}" for k in range(300)]
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(words, n)) for n in range(1, 20) for _ in range(10)]
    items = decontaminate.Items(list(enumerate(texts)))
    around = [" ".join(rng.choice(words, 20)) for _ in texts]
    found = {(t, i) for t, i, _, n in items.search([f"{a} {x} {a}" for a, x in zip(around, texts)]) if n == 0}
    assert all((k, k) in found for k in range(len(texts)) if len(texts[k].split()) < 10)
    assert sum((k, k) in found for k in range(len(texts))) >= 0.95 * len(texts)


def test_quality_rules_learn_a_sign_of_junk(spark):
    docs = documents(spark, [f"{PROSE} {k}" if k % 2 else f"{PROSE} {k}".replace(" ", "$$$ ") for k in range(80)] + [None])
    labels = docs.where("doc_id < 80").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels.where("doc_id < 60")).collect()}
    assert len(scores) == 81 and all((scores[k] > 0.5) == bool(k % 2) for k in range(60, 80))


def test_disguised_words_are_restored(spark):
    docs = documents(spark, ["you are an idiot and a stupid person", "an idiot said so", None, ""] * 5)
    model = toxicity.letter_model(docs)
    for disguised in ("1d10t", "i d i o t", "idiiiiot", "i.d.i.o.t"):
        assert toxicity.restored(f"an {disguised} said", model) == "an idiot said"
    assert toxicity.restored(PROSE, model) == PROSE
    for disguised in ("idio7", "idi07", "1d107", "i d 1 0 t", "1 d 1 0 7"):
        assert toxicity.restored(f"an {disguised} said", model) == "an idiot said"
    assert toxicity.restored("said so! 1 2 3 4 5", model) == "said so! 1 2 3 4 5"


def test_toxicity_finds_disguised_words(spark):
    texts = [f"{PROSE} {k}" + (" idiot" if k % 2 else "") for k in range(120)] + ["you 1d10t", None]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert scores[120] > 0.5 > scores[121] and scores[1] > 0.5 > scores[0]


def test_articles_follow_the_host(spark):
    page = '<body><nav><a href="/">Home</a></nav><div class="post-12"><p>One &amp; two\n three<p>Four</div><div class="comments"><p>Me too</div><script>"</p>"</script>'
    pages = spark.createDataFrame([(1, "http://a.org/1", page), (2, "http://a.org/2", None), (3, None, "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_articles(pages).collect()} == {1: "One & two three\n\nFour", 2: "", 3: ""}


@pytest.mark.parametrize("page, text", [
    ('<body class="has-sidebar"><p>One two</p><div class="sidebar-left">Menu</div>', "One two"),
    ('<body><div class="content with-sidebar"><p>One two</p></div><div class="site-footer">Us</div>', "One two"),
    ('<head><title>T</title><body><form><div class="nav">Home</div><p>One two three</p></form>', "One two three"),
    ('<body><div class="ad">Buy one and get two today</div><article><h1>One</h1><p>Two</p></article>', "One\n\nTwo"),
    ('<body><div class="text"><p>One two</p></div><div class="comments"><p>Me too</p><p>And me</p><p>Me three</p></div>', "One two"),
    ('<body><div><h1>One</h1><p>Two</p></div><footer><p>We are a very long footer</p><p>with more text</p><p>than the article</p></footer>', "One\n\nTwo"),
    ('<body><div class="cookie-notice"><p>We use cookies and say so at length</p></div><article><p>One two</p></article>', "One two"),
    ('<body><header><h1>Site</h1></header><article><header class="post-header"><h1>One</h1></header><p>Two</p><footer>Tags</footer></article>', "One\n\nTwo"),
    ('<body><article><p class="advert">Buy<p>One</p><button>Send</button><select><option>A</select><ul><li>Two<li class="ad">Buy<li>Three</ul></article>', "One\n\nTwo\n\nThree"),
    ("<body><article><p title=it's>One</p><p data-x='a>b' id=x=\"y>Two</p></article>", "One\n\nTwo"),
    ('<body><a href="#m">Skip</a><form id="aspnet"><div class="menu">Home</div><h1>One</h1><p>Two</p></form>', "One\n\nTwo"),
    ('<body><nav>Home</nav><footer>Us</footer>', "")])
def test_side_parts_leave_the_article(page, text):
    assert articles.article(page, None) == text


@pytest.mark.parametrize("page", [
    "<body><article><h1>Title</h1><p>Opening</p><section>One two three four</section><section>Five six seven eight</section></article><div>Us</div>",
    "<body><div class='a'><h1>Title</h1><div><p>Opening</p></div><div class='b'><ul><li>One two three four<li>Five six seven eight</ul></div></div>",
    "<body><h1>Title</h1><p>Opening</p><div>One two three four</div><div>Five six seven eight</div>"])
def test_articles_keep_titles_above_their_parts(page):
    path = articles.best_container(articles.blocks(page))[0]
    assert articles.article(page, path) == "Title\n\nOpening\n\nOne two three four\n\nFive six seven eight"


@pytest.mark.parametrize("hashed", [True, False])  # plain numbers share their first bits, so that the wide table doesn't part them
def test_shares_of_digests_give_exact_differences(spark, hashed):
    sets = [(0, [1, 2, 3], [2, 3, 4]), (1, [], []), (2, list(range(500)), list(range(1000, 1500))), (3, [5], [5]),
            (4, list(range(5000)), list(range(100, 9000))), (5, [], [7])]
    pairs = spark.createDataFrame(sets, "id long, a array<long>, b array<long>")
    if hashed:
        pairs = pairs.select("id", *(F.transform(c, lambda d: F.xxhash64(d)).alias(c) for c in "ab"))
    got = pairs.select("id", sketches.differing(F.col("a"), F.col("b")).alias("n")).collect()
    assert {r.id: r.n for r in got} == {i: len(set(a) ^ set(b)) for i, a, b in sets}


def test_wider_tables_recover_what_narrow_ones_cannot(spark):
    rows = spark.range(200).select("id", *(F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.xxhash64("id", i, F.lit(s))).alias(s) for s in "ab"))
    tries = [F.size(sketches.peel(*(sketches.cells(F.col(c), k) for c in "ab"), k)) for k in range(3)]
    found = rows.select(*(F.count_if(t == 24).alias(f"n{k}") for k, t in enumerate(tries))).first()
    assert found.n0 < found.n1 <= found.n2 == 200


def test_stored_fingerprints_tell_the_changed_pieces(spark):
    lines = [f"Line {k} of the text. " for k in range(2000)]
    texts = [("".join(lines), "".join(lines[:700] + ["A new line. "] + lines[702:])), ("", None), (PROSE, PROSE), ("".join(lines), PROSE)]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "id long, a string, b string")
    sets = rows.select("id", "a", "b", *(sketches.digests(F.col(c)).alias(f"{c}_set") for c in "ab"))
    prints = sets.select("*", *(sketches.fingerprint(F.col(c), sketches.cells(F.col(f"{c}_set"))).alias(f"{c}_print") for c in "ab"))
    for r in prints.withColumn("changed", sketches.changes(F.col("a_print"), F.col("b_print"))).collect():
        assert (r.a_print == r.b_print) == (r.id in (1, 2))
        assert r.changed is None if r.id == 3 else set(r.changed) == set(r.a_set) ^ set(r.b_set)


def test_repeated_pieces_count(spark):
    line, other = "The same line again. ", "Something else here. "
    texts = [(0, line * 900, line * 600 + other * 300), (1, line * 3 + other, line * 3 + other), (2, "", None), (3, line * 4, line * 3 + other)]
    rows = spark.createDataFrame(texts, "id long, a string, b string")
    rows = rows.withColumns({f"{c}_set": sketches.digests(F.col(c)) for c in "ab"})
    rows = rows.withColumns({f"{c}_cells": sketches.cells(F.col(f"{c}_set")) for c in "ab"})
    assert all(len(set(r.a_set)) == len(r.a_set) for r in rows.collect())
    likeness = sketches.likeness(*(F.col(f"{c}_{part}") for part in ("set", "cells") for c in "ab"))
    near = {r.id: r.near for r in rows.select("id", likeness.alias("near")).collect()}
    assert near[1] == near[2] == 1 and abs(near[0] - 2 / 3) < 0.01 and near[3] == 0.75


def test_chat_examples_can_be_read_back(spark):
    rows = [(1, 0, "user", "a\\<|im_end|>\n"), (1, 1, "assistant", "b<|"), (1, 2, "user", None), (1, 3, "assistant", "c"),
            (2, None, None, "x"), (2, 0, "user", "y")]
    made = chat.examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: r for r in chat.read_examples(made).collect()}
    assert made.count() == 3 and back[1].replies == ["b<|", "c"] and back[2].replies == []
    assert [tuple(t) for t in back[1].turns] == [(r, t or "") for _, _, r, t in rows[:4]]


def test_forest_removes_false_findings(spark):
    docs = documents(spark, [f"password={zlib.crc32(b'%d' % k):08x}{k:012x} and riverriverriver{'river' * (k % 3)}" for k in range(60)] + [None, ""])
    found = secret_scan.candidates(docs, frozenset(["river"])).cache()
    labelled = found.where("doc_id < 40").withColumn("label", (~F.col("found").startswith("river")).cast("int"))
    kept = secret_scan.secrets(found, labelled).where("doc_id >= 40").collect()
    assert len(kept) == 20 and not any(r.found.startswith("river") for r in kept)


@pytest.mark.parametrize("text, value", [  # credentials made up for this test
    ('password = "S3cret!pw"', "S3cret!pw"), ("DB_PASSWORD=hunter2; next", "hunter2"), ('{"token": "a b$c"}', "a b$c"),
    ("the password is 'pa ss'", "pa ss"), ("Authorization: Bearer x.y~z", "x.y~z")])
def test_assigned_values_of_any_form_are_candidates(text, value):
    assert value in [text[a:b] for a, b in secret_scan.spans(text)]


def test_tables_of_fingerprints_are_not_broadcast(spark, odd):
    links = simhash.near_links(simhash.fingerprints(odd).select("fp"))
    for found in (links, simhash.near_duplicate_groups(odd)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
