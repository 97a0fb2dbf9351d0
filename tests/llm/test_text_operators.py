"""The text operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests.
"""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firewatch.llm import fingerprints as fp
from firewatch.llm import maintext, simhash, warc
from firewatch.llm.bytespans import IS_SPACE, SpanHasher, runs, text_slices
from firewatch.llm.language import fit_languages, predict_languages, tree_nodes
from firewatch.llm.mixing import fit_budget, mix_sources, mixed_documents
from firewatch.llm.packing import WordTokenizer, best_fit, fewest_bins, pack, pack_documents, pack_lengths
from firewatch.llm.quality import fit_quality, isotonic, statistics
from firewatch.llm.ranking import ranked
from firewatch.llm.scoring import kept, scored
from firewatch.llm.search import top_k, whole_numbers
from firewatch.llm.toxicity import fit_toxicity, word_features

ODD_TEXTS = [None, "", " ", "\n\n", "a", "é ß 漢字", "x" * 3_000_000, "same same", "same same"]
SCHEMA = "doc_id long, text string, lang string, source string, score string"


def frame(spark, texts, lang="en", source="s"):
    """Documents with an extra column whose name clashes with a result's."""
    return spark.createDataFrame([(i, t, lang, source, "extra") for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_spans_match_split():
    texts = pa.array(["one two  one", None, "", "\ttwo\n", "one"])
    ((_, data, offsets),) = text_slices(texts)
    start, end, row = runs(~IS_SPACE[data], offsets)
    found = [(int(r), data[a:b].tobytes().decode()) for a, b, r in zip(start, end, row)]
    assert found == [(0, "one"), (0, "two"), (0, "one"), (3, "two"), (4, "one")]
    hashes = SpanHasher(data)(start, end)
    assert hashes[0] == hashes[2] == hashes[4] and hashes[1] == hashes[3] != hashes[0]


def test_ranks_are_exact_in_groups_of_any_size(spark):
    rows = spark.range(5000).withColumn("k", (F.col("id") < 4000).cast("int"))
    rows = rows.withColumn("n", F.when(F.col("k") == 1, 4000).otherwise(1000))
    got = ranked(rows, ["k"], "n", F.struct(F.xxhash64("id"), "id")).groupBy("k").agg(F.sort_array(F.collect_list("rank")))
    assert {k: r == list(range(len(r))) for k, r in got.collect()} == {0: True, 1: True}


def test_quality_is_learned_and_odd_texts_get_a_score(spark):
    rng = random.Random(1)
    good = [sentence(rng, ["the", "river", "runs", "under", "old", "stone", "bridges."], 60) for _ in range(150)]
    poor = [sentence(rng, ["BUY!!", "NOW!!", "$$$", "|", "CHEAP!!"], 60) for _ in range(150)]
    docs = frame(spark, good + poor + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(200)] + [(300, None)], "doc_id long, label int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in scored(docs, model).collect()}
    assert len(scores) == 309 and all(0 <= s <= 1 for s in scores.values())
    assert max(scores[i] for i in range(200, 300)) < 0.5 < min(scores[i] for i in range(150))
    left = kept(docs, model, lambda s: s >= 0.5)
    assert left.columns == docs.columns and left.where("doc_id < 300").count() == 150
    untaught = fit_quality(docs, labels.where("false"))
    assert untaught.score(pa.array([None, "x"])).tolist() == [1.0, 1.0]
    assert np.isfinite(statistics(pa.array(ODD_TEXTS))).all()


def test_isotonic_fit_rises_and_keeps_the_mean():
    knots, share = isotonic(np.arange(5.0), np.array([1.0, 0, 3, 2, 4]), np.full(5, 4.0))
    assert (np.diff(share) >= 0).all() and knots.tolist() == [0, 1, 2, 3, 4, 4]
    assert share.tolist() == [0.125, 0.125, 0.625, 0.625, 1, 1]


def test_toxicity_is_learned_from_toxic_and_unlabelled_text(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(300)]
    texts = [sentence(rng, words, 40) + (" Blorkface, " + rng.choice(words) if i % 5 == 0 else "") for i in range(800)]
    docs = frame(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in scored(docs, fit_toxicity(docs, labels)).collect()}
    wrong = [i for i in range(400, 800) if (scores[i] >= 0.5) != (i % 5 == 0)]
    assert not wrong and all(0 <= s < 0.5 for i, s in scores.items() if i >= 800)
    assert fit_toxicity(docs, labels.where("label = 0")).score(pa.array(["x", None])).tolist() == pytest.approx([1e-4] * 2)


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    words = {"aa": ["kala", "mana", "tara", "saka"], "zz": ["prst", "krkz", "vlts", "strz"]}
    rows = [(i, sentence(rng, words[lang], 30), lang) for i, lang in enumerate(["aa", "zz"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = frame(spark, ["TARA mana", "vlts krkz", "12 34", *ODD_TEXTS])
    got = {r.doc_id: r for r in predict_languages(asked, fit_languages(docs)).collect()}
    assert [got[i].lang_pred for i in range(7)] == ["aa", "zz", "und", "und", "und", "und", "und"]
    assert len(got) == 12 and all(0 <= r.score <= 1 for r in got.values())
    untaught = predict_languages(asked, fit_languages(docs.where("false")))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_code_lengths_are_those_of_the_context_tree(spark):
    docs = spark.createDataFrame([("abab", "l")], "text string, lang string")
    model = fit_languages(docs)
    # After "aba" only b was seen, once: half for b, half for the escape.
    gram = lambda s: np.array([int.from_bytes(s.encode(), "big")], np.uint32)
    assert model.code_lengths(gram("abab"), 3)[0, 0] == pytest.approx(1)
    # z after "aba": escapes after 3, 2 and 1 bytes, then 2 kinds of 4 + 2, then one of 256 values.
    after_a = -np.log2(1 / 3)
    after_ba = 1.0
    assert model.code_lengths(gram("abaz"), 3)[0, 0] == pytest.approx(1 + after_ba + after_a + np.log2(3) + 8, abs=1e-4)


def test_fingerprints_ignore_order_and_follow_edits():
    texts = pa.array(["one\ntwo\nthree", "three\none\ntwo", "one\ntwo", "three", "", None, "one\ntwo\nthree\nthree"])
    codes = fp.encode(*fp.fingerprint_arrays(texts))
    assert codes[0] == codes[1] and codes[4] == codes[5] and len(set(codes)) == 5
    assert fp.insert(codes[2], codes[3]) == codes[0] and fp.delete(codes[6], codes[3]) == codes[0]


def test_likeness_of_edited_and_other_texts(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghijklm") for _ in range(6)) for _ in range(5000)]
    a, b = sentence(rng, words, 400), sentence(rng, words, 400)
    texts = spark.createDataFrame([(1, a, a[: len(a) * 3 // 4] + b[: len(a) // 4], b)], "id int, a string, e string, b string")
    row = fp.with_fingerprints(texts, {"a": "fa", "e": "", "b": "fb"}, {"near": ("a", "e"), "far": ("a", "b"), "same": ("a", "a")}).first()
    assert row.asDict().keys() == {"id", "fa", "fb", "near", "far", "same"}
    assert row.near == pytest.approx(0.75, abs=0.12) and row.far < 0.25 and row.same == 1


def brute_components(ids, prints, bits):
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= bits:
                    root[i] = root[j] = min(root[i], root[j])
    return {i: min(ids[k] for k in range(len(ids)) if root[k] == root[n]) for n, i in enumerate(ids)}


def test_simhash_matches_its_definition():
    text = "One two\tTHREE four\x0bfive É"
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text.encode(), 3) == want
    assert simhash.simhash(b" \n", 3) == 0 and simhash.simhash(b"A b", 3) == xxhash.xxh64_intdigest(b"a b", 42)


@pytest.mark.parametrize("group_size", [2048, 3])
def test_near_fingerprints_connect_as_all_pairs_would(spark, monkeypatch, group_size):
    monkeypatch.setattr(simhash, "GROUP_SIZE", group_size)
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(8)]
    prints = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for s in seeds for _ in range(12)}
    prints = sorted(prints)
    from firewatch.operators.graph import components
    from firewatch.plans.workspace import Rounds

    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fp long")
    links = simhash.similar_fingerprints(table, 2, Rounds(spark, "test"))
    got = {r.v % 2**64: r.component for r in components(links).collect()}
    want = brute_components(prints, prints, 2)
    groups = lambda labels: {frozenset(p for p in labels if labels[p] == c) for c in set(labels.values())}
    assert groups(got) == {g for g in groups(want) if len(g) > 1}


def test_one_document_of_each_group_of_copies_stays(spark):
    docs = frame(spark, ["a b c d e f", "A b c d e f", "quite another text here", *ODD_TEXTS])
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    # Null, empty and blank texts have fingerprint zero and form a group.
    assert sorted(r.doc_id for r in left.select("doc_id").collect()) == [0, 2, 3, 7, 8, 9, 10]
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_rows_with_null_or_repeated_ids_are_told_apart(spark):
    story, other, third = "a b c d e f", "quite another text here", "one more of these texts"
    rows = [(1, story), (2, story), (2, other), (3, third), (3, third), (None, third), (None, "without an id it stays")]
    docs = spark.createDataFrame([(i, t, "en", "s", "x") for i, t in rows], SCHEMA)
    left = simhash.drop_near_duplicates(docs).select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [(1, story), (2, other), (3, third), rows[-1]]))
    mixed = mixed_documents(docs, share=2.0).select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, mixed))) == sorted(map(str, rows * 2))


def test_budget_is_met_exactly_where_a_subset_does():
    rng = np.random.default_rng(6)
    for _ in range(200):
        lengths = np.unique(rng.integers(1, 40, rng.integers(1, 7)))
        counts = rng.integers(1, 5, len(lengths))
        taken = fit_budget(lengths, counts, budget := int(rng.integers(0, lengths @ counts + 1)))
        assert ((0 <= taken) & (taken <= counts)).all() and 0 <= budget - lengths @ taken <= lengths.max()
    assert fit_budget(np.array([3, 5, 7]), np.array([2, 2, 2]), 15) @ [3, 5, 7] == 15


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randint(0, 30), "en", s, "x") for i in range(600) for s in [["a", "b", "b", None][i % 4]]]
    docs = spark.createDataFrame(rows + [(900, None, "en", "empty", "x")], SCHEMA)
    got = mix_sources(docs).collect()
    assert len(got) == 601 and sorted(got) == sorted(mix_sources(docs).collect())
    taken = {}
    for r in got:
        assert 0 <= r.times <= 2
        taken[r.target] = taken.get(r.target, 0) + r.size * r.times
    assert all(abs(target - words) <= 1 for target, words in taken.items())
    assert sum(taken.values()) == pytest.approx(1.5 * sum(r.size for r in got), abs=3)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.times for r in got)
    assert mix_sources(docs.where("false")).count() == 0


def fewest_by_trial(items, capacity):
    best = len(items)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + items[i] <= capacity and bins[k] not in bins[:k]:
                place(i + 1, [*bins[:k], bins[k] + items[i], *bins[k + 1 :]])
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best


def test_short_contexts_are_counted_before_rare_long_ones_go(spark):
    rows = [("en", b"abcd", 5), ("en", b"bbcd", 1), ("en", b"cbcd", 1), ("en", b"xxxd", 3), ("fr", b"abcd", 2)]
    table = spark.createDataFrame([(lang, int.from_bytes(g), n) for lang, g, n in rows], "lang string, gram long, n long")
    got = {(r.lang, r.gram.to_bytes(r.level + 1)): r.n for r in tree_nodes(table, 2).collect()}
    assert got == {("en", b"d"): 10, ("en", b"cd"): 7, ("en", b"xd"): 3, ("en", b"bcd"): 7, ("en", b"xxd"): 3, ("en", b"abcd"): 5,
                   ("en", b"xxxd"): 3, ("fr", b"d"): 2, ("fr", b"cd"): 2, ("fr", b"bcd"): 2, ("fr", b"abcd"): 2}


def test_packing_is_optimal_on_small_cases():
    rng = np.random.default_rng(8)
    for _ in range(150):
        capacity = int(rng.integers(6, 30))
        items = sorted(rng.integers(1, capacity + 1, rng.integers(1, 9)).tolist(), reverse=True)
        counts = np.bincount(items, minlength=capacity + 1)
        bins = pack_lengths(counts, capacity)
        used = np.bincount([x for times, bin_ in bins for x in bin_ * times], minlength=capacity + 1)
        assert (used == counts).all() and max(sum(b) for _, b in bins) <= capacity
        assert fewest_bins(counts, capacity) <= sum(n for n, _ in bins) == fewest_by_trial(items, capacity)


def test_packing_needs_no_more_bins_than_best_fit():
    rng = np.random.default_rng(3)
    for _ in range(100):
        capacity = int(rng.integers(20, 200))
        items = rng.integers(1, capacity + 1, rng.integers(1, 150))
        counts, rooms = np.bincount(items, minlength=capacity + 1), []
        for item in sorted(items.tolist(), reverse=True):
            fits = [i for i, room in enumerate(rooms) if room >= item]
            if fits:
                rooms[min(fits, key=rooms.__getitem__)] -= item
            else:
                rooms.append(capacity - item)
        assert sum(n for n, _ in best_fit(counts, capacity)) == len(rooms)
        assert sum(n for n, _ in pack_lengths(counts, capacity)) <= len(rooms)


def test_words_are_encoded_as_whole_texts_are():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's DON'T l'an x*** 12,5%", "a<|endoftext|>b <|ENDOFTEXT|>", "É é İ Σας ß ŉ ﬁ", "a\u0085b\x1cc “q”", "漢字", ""]
    whole = Tokenizer.from_file(path)
    for text in texts:
        want = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(WordTokenizer(path).encode(text.encode()), np.uint32).tolist() == want


def test_places_are_gapless_also_for_repeated_pieces(spark):
    rng = random.Random(9)
    rows = [(i // 2, 0, rng.randint(1, 64)) for i in range(3000)] + [(7, 1, 64)] * 1500
    got = pack(spark.createDataFrame(rows, "doc_id long, piece int, length long"), 64).toPandas()
    got = got.sort_values(["sequence_id", "offset"])
    assert len(got) == 4500 and (got.groupby("sequence_id").length.cumsum() - got.length == got.offset).all()
    assert got.groupby("sequence_id").length.sum().max() <= 64
    assert pack(spark.createDataFrame([], "doc_id long, piece int, length long"), 64).count() == 0


def test_packed_sequences_hold_the_token_ids_of_all_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["one two three", "four five " * 20, "", None, "漢字"]
    got = pack_documents(frame(spark, texts), path, capacity=16).orderBy("doc_id", "piece").collect()
    found = {i: [] for i in range(len(texts))}
    for r in got:
        assert r.start == len(found[r.doc_id]) and r.length == len(r.ids)
        found[r.doc_id] += r.ids
    whole = Tokenizer.from_file(path)
    assert found == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(10)
    rows = [(i, rng.normal(size=12).round(1).tolist()) for i in range(400)]
    rows += [(400, None), (401, [None] * 12), (402, [float("nan")] * 12), (403, rows[0][1]), (404, [1e6] * 12)]
    got = top_k(whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 256), F.col("vec_id") % 50 == 0, 5)
    whole = {i: [int(np.floor(x * 256)) for x in v] for i, v in rows if i not in (400, 401, 402)}
    want = []
    for q in range(0, 400, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got.collect())) == want


PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li>Home</ul></nav>
<div class="box1"><p>Call us any time</p></div>
<article><h1>Title &amp; more</h1><p>First  <b>bold</b>
line {0}<p>Second<br>line<script>var a="</p>";</script></p><div class="comments"><p>Great!</p></div></article>
<div class="ad">Buy</div><footer>&copy; {0}</footer></body></html>"""


@pytest.mark.parametrize("name", ["share-prices", "social-history", "notice-period", "promoted-officers"])
def test_sections_of_an_article_may_be_named_after_their_subject(name):
    for attribute in ("class", "id"):
        page = f'<article><p>First</p><section {attribute}="{name}">Second</section><div {attribute}="share-buttons">Share</div></article>'
        assert maintext.main_text(page) == "First\nSecond"


def test_end_tags_may_be_left_out():
    cells = '<table><tr><td class="sidebar"><p>Menu<td class="content"><p>The whole story<tr><td>More</table>'
    assert maintext.main_text(cells) == "The whole story\nMore"
    assert maintext.main_text("<p>one<div>two</div>three<ul><li>a<ul><li>b</ul><li>c</ul>") == "one\ntwo\nthree\na\nb\nc"
    assert maintext.main_text('<dl><dt>a<dd class="ad"><p>b<dt>c</dl>') == "a\nc"


def test_deep_pages_take_time_in_proportion():
    deep = "<div>" * 50_000 + "<li>a</li>" * 50_000
    assert maintext.main_text(deep) == "\n".join("a" * 50_000)
    styles = maintext._Styles()
    styles.read(deep)
    assert len(styles.found) == 50_000


def test_main_text_of_one_page():
    assert maintext.main_text(PAGE.format(1)) == "Title & more\nFirst bold line 1\nSecond line"
    assert maintext.main_text(None) == maintext.main_text("") == maintext.main_text("<p></p>") == ""
    assert maintext.main_text("plain <i>words") == "plain words"


@pytest.mark.parametrize("before, after", [
    ('<body><div class="layout-with-sidebar">', "</div>"),
    ('<body class="no-comments"><form id="page">', "</form>"),
    ("<head><title>T</title><body>", ""),
    ("<head><title>T</title><noscript><p>Off</p></noscript>", ""),
])
def test_an_article_is_found_whatever_encloses_it(before, after):
    more = '<div class="related"><article>Other</article></div><div class="comments"><article class="comment">Yes</article></div>'
    assert maintext.main_text(f"<html>{before}<article><p>The whole story</p></article>{more}{after}") == "The whole story"
    assert maintext.main_text(f"<html>{before}<main><p>The whole story</p>{more}</main>{after}") == "The whole story"


def test_text_begins_the_body_and_teasers_are_no_article():
    assert maintext.main_text("<head><meta charset=utf-8>\n<b>Plain</b> text") == "Plain text"
    comment = '<div class="comments"><article class="comment">Much longer than the story itself</article></div>'
    assert maintext.main_text("<article>The whole story</article>" + comment) == "The whole story"
    assert maintext.main_text('<div>The whole story</div><div class="related"><article>Other</article></div>') == "The whole story"


def test_branches_shared_by_a_site_are_removed(spark):
    page = '<body><div class="box1"><p>Call us any time</p></div><div class="story"><p>News {0}</p><p>of {1}</p></div></body>'
    rows = [(i, f"https://Site.example/{i}", page.format(i, i * i)) for i in range(20)]
    rows += [(50, "https://lone.example/", page.format(1, 2)), (51, None, None), (52, "junk", "<div>")]
    got = {r.page_id: r.text for r in maintext.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "News 3\nof 9" and got[50] == "Call us any time\nNews 1\nof 2" and got[51] == got[52] == ""


def test_a_page_keeps_its_own_content_where_most_of_its_site_repeats(spark):
    page = '<body><div class="menu">{0}</div><div class="content"><p>{1}</p></div><div class="box1"><p>Call us</p></div></body>'
    rows = [(i, f"https://site.example/{i}", page.format(i, "Please log in" if i < 38 else f"Story {i}")) for i in range(40)]
    got = {r.page_id: r.text for r in maintext.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "" if i < 38 else f"Story {i}" for i in range(40)}


def response(record_id, html, **headers):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nServer: demo\r\n\r\n" + html.encode()
    own = {"WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Date": "2024-01-01T00:00:00Z", **headers}
    return warc.write_record(own, http)


def test_derived_records_link_back_and_read_again(spark):
    html = "<title>x</title><p>Grüße &amp; more</p><p>End"
    rows = [(1, response("<urn:uuid:1>", html, **{"WARC-Target-URI": "http://a.example/"})), (2, None), (3, b"cut off"), (4, response("<urn:uuid:4>", ""))]
    got = warc.derive_records(spark.createDataFrame(rows, "page_id long, record binary")).collect()
    assert sorted((r.page_id, r.record_type) for r in got) == [(1, "conversion"), (1, "metadata"), (4, "conversion"), (4, "metadata")]
    text = next(r for r in got if r.page_id == 1 and r.record_type == "conversion")
    assert text.content == "Grüße & more\nEnd" and text.refers_to == "<urn:uuid:1>" and text.target_uri == "http://a.example/"
    assert text.payload_digest == warc.digest(html.encode())
    headers, content = warc.read_record(bytes(text.record))
    assert content.decode() == text.content and headers["warc-refers-to"] == "<urn:uuid:1>"
    assert headers["warc-block-digest"] == warc.digest(content)
    facts = next(r.content for r in got if r.page_id == 1 and r.record_type == "metadata")
    assert "http-header-server: demo" in facts and "http-status: 200" in facts


def test_hashing_words_and_windows_takes_little_memory():
    texts = pa.array(["a few words of made-up text " * 80] * 2000)
    fp.fingerprint_arrays(texts[:1]), list(word_features(texts[:1]))

    def peak(work):
        tracemalloc.start()
        try:
            work()
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(lambda: [len(features[3]) for features in word_features(texts)]) < 50e6
    assert peak(lambda: [fp.fingerprint_arrays(texts.slice(i, fp.ROWS)) for i in range(0, len(texts), fp.ROWS)]) < 50e6
