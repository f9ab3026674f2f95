"""Document operators on small and odd tables. All texts are made up for the tests."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tickwise.llm import html_text, mixing, packing, quality, repeated_text, simhash, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_of(spark, texts, **more):
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, DOCS)
    return frame.withColumns({name: F.lit(value) for name, value in more.items()})


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs in every column, an empty and a blank text, a repeated row, a long text, columns with clashing names."""
    rows = [(1, "one two three four five", "en", "a", 23), (1, "one two three four five", "en", "a", 23),
            (2, None, None, None, None), (3, "", "en", "a", 0), (4, " \n\t", "en", "b", 3), (None, "lone words", "en", "b", 10),
            (5, "word " * 9000, "en", None, 45000), (6, "one two three four five", None, "b", 23)]
    return spark.createDataFrame(rows, DOCS).selectExpr("*", "1 size", "'x' component", "2 rank", "3 version", "4 removed",
                                                        "5 label", "6 bucket")


LABELS = "doc_id long, quality int, toxic int"


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_shingle_bits():
    for text in ("", None, "Ä One", "a b c d", "The the THE the end of a b c d e f g é ü"):
        assert simhash.text_fingerprint(text, 4) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("blocks", [5, 3, 1])
def test_links_equal_brute_force(spark, blocks, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 20)
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 60, np.uint64)
    for _ in range(4):
        flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), False)) for _ in prints[:60]]
        prints = np.concatenate([prints, prints[:60] ^ np.array(flips, np.uint64)])
    prints = np.unique(prints)
    frame = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view(np.int64))], "fingerprint long, node long")
    links = simhash.fingerprint_links(frame, 4, blocks)
    groups = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
    wanted = simhash.linked_groups(prints, 4)
    assert [groups.get(i, i) for i in range(len(prints))] == wanted.tolist()


def test_crowded_shards_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 7)
    frame = spark.createDataFrame([((1 << i) - 1, i) for i in range(40)], "fingerprint long, node long")
    found = simhash.connected_components(simhash.fingerprint_links(frame, 1))
    assert {r["component"] for r in found.collect()} == {0} and found.count() == 40


def test_near_duplicates_of_odd_rows(spark, odd):
    found = sorted(map(tuple, simhash.simhash_components(odd).select("doc_id", "component_id").collect()), key=str)
    assert found == sorted([(1, 1), (1, 1), (2, 2), (3, 2), (4, 2), (None, None), (5, 5), (6, 1)], key=str)
    bridge = spark.createDataFrame([(7, 0), (None, 15), (9, 255), (None, 255), (None, (1 << 40) - 1)], "id long, fingerprint long")
    with_prints = {r["fingerprint"]: r["component_id"] for r in simhash.fingerprint_components(bridge, 4).collect()}
    assert with_prints == {0: 7, 15: 7, 255: 7, (1 << 40) - 1: None}
    kept = simhash.drop_near_duplicates(spark, odd, "")
    assert kept.columns == odd.columns and {r["doc_id"] for r in kept.collect()} == {1, 2, 5, None}
    assert kept.count() == 4
    assert simhash.simhash_components(odd.limit(0)).count() == 0


def test_repeated_passage_goes_wherever_it_stands(spark):
    passage = " ".join(f"Sentence {n} of a passage that is copied." for n in "abcdefgh")
    texts = [f"First text.\n{passage}\nIts end.", f"Another start here now. {passage} And another end there.",
             passage, "Its end.", "A clean text of its own. It stays."]
    rows = {r["doc_id"]: r for r in repeated_text.remove_repeated_passages(docs_of(spark, texts)).collect()}
    assert [rows[i]["text"] for i in (0, 3, 4)] == [texts[0], texts[3], texts[4]]
    assert rows[1]["text"] == "Another start here now. And another end there."
    assert [texts[1][s["start"]:s["end"]].strip() for s in rows[1]["removed"]] == [passage]
    assert rows[2]["text"] == "" and [tuple(s) for s in rows[2]["removed"]] == [(0, len(passage))]
    left = repeated_text.drop_repeated_passages(spark, docs_of(spark, texts), "")
    assert {r["doc_id"] for r in left.collect()} == {0, 1, 3, 4}


def test_one_row_of_a_group_is_kept_without_ids_too(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(None, text, "en", "a", 1), (None, text, "en", "b", 1), (None, text + " end", "en", "a", 1), (7, "other", "en", "a", 1),
            (None, "other", "en", "a", 1), (7, "other", "en", "a", 1)]
    kept = simhash.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 7]


def cut_texts(spark, texts):
    return [r["text"] for r in repeated_text.remove_repeated_passages(docs_of(spark, texts)).orderBy("doc_id").collect()]


def test_copied_passage_of_short_lines_goes(spark):
    verse = "\n".join(f"Oh {word}!" for word in "one two three four five six seven eight nine ten eleven twelve thirteen".split())
    signs = "".join(chr(0x4E00 + 37 * i) for i in range(40))
    assert cut_texts(spark, [f"Start.\n{verse}", f"Other.\n{verse}\nEnd.", f"{signs}。", f"x {signs} y"]) == [
        f"Start.\n{verse}", "Other.\nEnd.", f"{signs}。", "x y"]


def test_new_short_lines_between_copied_passages_stay(spark):
    first, second = (" ".join(f"Sentence {n} of the {name} part." for n in range(8)) for name in ("upper", "lower"))
    new = "apple\npear\nplum\n"
    assert cut_texts(spark, [f"{first}\n{second}", f"{first}\n{new}{second}"])[1] == new


def test_every_word_has_a_hash_of_its_own():
    for text in ("a b  c", "一丁 x一y z", "", " \n ", "A b\u3000c กขa", "x" * 50000 + " y", None, "\x1ca\x1fb\x85c", "tail ",
                 "\U00020001\U00020002b \U0001f600\U0001f601"):
        words, hashes = repeated_text.WORD.findall((text or "").lower()), repeated_text.word_hashes(text)
        assert len(words) == len(hashes) and len(set(words)) == len(set(hashes.tolist())), text


def test_length_of_the_shared_words_decides(spark):
    shared = " ".join(f"w{i}" for i in range(12)) + ". " + " ".join(f"v{i}" for i in range(13))
    short = " ".join(f"u{i}" for i in range(24))
    texts = [f"Here begins {shared} and goes on. {short} one", f"There starts {shared} but ends. {short} two"]
    assert cut_texts(spark, texts) == [texts[0], f"There starts but ends. {short} two"]


def test_repeated_windows_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    pool = [" ".join(rng.choice(list("abcdefghij"), 60)) for _ in range(6)]
    texts = []
    for _ in range(40):
        parts = [p[2 * int(a):2 * int(a) + 2 * int(n)] for p, a, n in zip(rng.permutation(pool), rng.integers(0, 30, 3), rng.integers(5, 60, 3))]
        texts.append(" ".join(" ".join(parts).split()))
    seen, wanted = {}, []
    for i, text in enumerate(texts):
        words, gone = text.split(), set()
        for at in range(len(words) - 24):
            first = seen.setdefault(tuple(words[at:at + 25]), (i, at))
            if first[0] != i or at - first[1] >= 25:
                gone.update(range(at, at + 25))
        wanted.append([w for n, w in enumerate(words) if n not in gone])
    assert [t.split() for t in cut_texts(spark, texts)] == wanted and sum(map(len, wanted)) < sum(len(t.split()) for t in texts)


def test_one_of_equal_texts_without_ids_keeps_its_passage(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text, "en", s, 1) for s in "abc"] + [(5, f"{text} end", "en", "a", 1)], DOCS)
    found = [r["text"] for r in repeated_text.remove_repeated_passages(docs).collect()]
    assert sorted(found) == ["", "", "", f"{text} end"]
    assert sorted(r["text"] for r in repeated_text.remove_repeated_passages(docs.limit(3)).collect()) == ["", "", text]


def test_repeated_passages_of_odd_rows(spark, odd):
    found = repeated_text.remove_repeated_passages(odd, min_words=5)
    assert found.count() == odd.count() and set(found.columns) == set(odd.columns)
    texts = {(r["doc_id"], r["text"]) for r in found.collect()}
    assert {(1, "one two three four five"), (6, ""), (2, None), (3, ""), (None, "lone words")} <= texts
    assert repeated_text.remove_repeated_passages(odd.limit(0)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_what_edit_distance_allows():
    terms = [("gloop", False), ("snarfle", False), ("blix", False), ("zorb", True)]
    finder = toxicity.Finder(terms)
    for word in ("gloop gloup glop gloopp goop xloop globs snarfle snarfl snarfel blix blax zorb zorbaste zarbaste loop "
                 "narfle gloopy glooo").split():
        exact = [t for t, stem in terms if word == t or stem and word.startswith(t)]
        near = sorted(t for t, stem in terms if not stem and len(t) >= 5 and edits(word, t) == 1)
        wanted = (exact[0], 0) if exact else (near[0], 1) if near else None
        assert finder[f'"{word}!'] == wanted, word


def toxic_table(spark):
    rng = np.random.default_rng(0)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}rd" for i in range(300)]
    texts = []
    for i in range(300):
        text = rng.choice(words, 40).tolist()
        if i % 5 == 0:
            text[int(rng.integers(1, 39))] = "gloopster"
        texts.append(" ".join(text))
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], LABELS)
    return docs_of(spark, texts), labels


def test_toxicity_on_held_out_and_misspelled_texts(spark, odd):
    docs, labels = toxic_table(spark)
    extra = spark.createDataFrame([(1000, "you are a glopster and so on", "en", "a", 1), (1001, None, None, None, None),
                                   (1002, "", "en", "a", 0)], DOCS)
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs.union(extra), labels).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(300))
    assert scores[1000] >= 0.3 and scores[1001] == scores[1002] < 0.3
    blank = toxicity.score_toxicity(odd, labels.limit(0))
    assert blank.count() == odd.count() and blank.where("toxicity = 0").count() == odd.count()


def test_short_terms_are_learned_and_found_beside_marks(spark):
    docs, labels = toxic_table(spark)
    docs = docs.withColumn("text", F.regexp_replace("text", "gloopster", "zub"))
    extra = spark.createDataFrame([(1000 + i, t, "en", "a", 1) for i, t in enumerate(["a zub's end", "this/zub", "you.zub", "zubr"])], DOCS)
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs.union(extra), labels).collect()}
    assert [scores[i] >= 0.3 for i in (0, 1, 1000, 1001, 1002, 1003)] == [True, False, True, True, True, False]
    found = toxicity.toxic_finds(toxicity.Finder([("gloop", False), ("snarf", False)]), "gloop/snarf gl-op")
    assert [f[:3] for f in found] == [(0, "gloop", 0), (0, "snarf", 0), (1, "gloop", 1)]


def test_quoted_terms_are_a_kind_of_their_own():
    finder = toxicity.Finder([("gloop", False)])
    assert [f[3] for f in toxicity.toxic_finds(finder, 'he said "what a gloop indeed" but gloop it is')] == [True, False]
    known = {("gloop", 0, False): 0.9, ("gloop", 0, True): 0.1}
    assert toxicity.window_score([(3, "gloop", 0, True)], known, 0.0) < 0.3 < toxicity.window_score(
        [(3, "gloop", 0, False)], known, 0.0)


def test_quality_on_held_out_texts(spark, odd):
    rng = np.random.default_rng(1)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}rd" for i in range(300)]
    texts = [" ".join(w + "%%" * (i % 4 == 0) for w in rng.choice(words, 30)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(400)], LABELS)
    rows = quality.score_quality(docs_of(spark, texts), labels).collect()
    right = [(r["quality_score"] >= 0.5) == (r["doc_id"] % 4 != 0) for r in rows]
    assert np.mean(right) > 0.97
    sample = docs_of(spark, texts[:9]).select("text", F.lit(1).alias("label"), F.col("doc_id").alias("place"))
    sizes = np.cumsum([len(quality.feature_shares(t)[0]) for t in texts[:9]])
    for fitting in (0, 4, 9):                                  # the sample ends before its features exceed the bound
        bound = int(sizes[fitting - 1]) if fitting else int(sizes[0]) - 1
        assert len(quality.training_examples(sample, bound)) == fitting
    blank = quality.score_quality(odd, labels.limit(0)).collect()
    assert len(blank) == odd.count() and {r["quality_score"] for r in blank} == {0.5}


def test_targets_stop_at_the_limit_and_share_the_rest():
    sizes = {None: 100, "b": 100, "a": 1000, "c": 0}
    targets = mixing.source_targets(sizes)                    # weights: a 3, b 1, c 2, None 3
    assert targets == {"a": 1400.0, "b": 200.0, None: 200.0, "c": 0.0}
    assert mixing.source_targets({}) == {}


def test_permutation_meets_every_place_once():
    for size in (1, 2, 5, 64, 1000):
        places = mixing.permuted(np.arange(size), size, np.full(size, 9, np.uint64))
        assert sorted(places.tolist()) == list(range(size))


def test_mix_meets_targets_and_spares_no_document(spark):
    rows = [(i, f"s{i % 4 if i % 3 else 0}", 1 + (i * 37) % 400) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    placed, pieces = mixing.mix_sources(docs, block_words=16)
    taken = {r[0]: r[1] for r in pieces.groupBy("source").agg(F.sum("words")).collect()}
    for r in placed.select("source", "target").distinct().collect():
        assert taken[r["source"]] == pytest.approx(r["target"], rel=0.01)
    per_doc = pieces.groupBy("doc_id", "size").agg(F.sum("words").alias("taken"))
    assert per_doc.where("taken > 2 * size").count() == 0
    again = mixing.mix_sources(docs.repartition(3), block_words=16)[1]
    assert again.exceptAll(pieces).count() == 0 and again.count() == pieces.count()


def test_documents_without_ids_are_mixed_one_by_one(spark, scratch):
    rows = [(None, f"word{i} one two", "en", "a", 13) for i in range(5)] + [(1, "these are four words", "en", "b", 20)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    found = mixing.mixed_word_counts(spark, scratch).collect()
    assert sorted((r["size"], r["source_size"], r["taken"]) for r in found) == [(3, 15, 3)] * 5 + [(4, 4, 8)]


def test_rows_given_twice_are_mixed_twice(spark, scratch):
    rows = [(1, "one two three", "en", "a", 13)] * 3 + [(2, "these are four words", "en", "b", 20)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    found = mixing.mixed_word_counts(spark, scratch).collect()
    assert sorted((r["doc_id"], r["size"], r["source_size"]) for r in found) == [(1, 3, 9)] * 3 + [(2, 4, 4)]


def test_mixed_texts_are_stretches_of_the_documents(spark, odd):
    mixed = mixing.mix_documents(spark, odd, "")
    assert mixed.columns == odd.columns
    sources = {r["doc_id"]: r["text"] for r in odd.collect()}
    found = mixed.collect()
    assert found and all(r["text"] and r["text"] in sources[r["doc_id"]] for r in found)
    assert mixing.mix_documents(spark, odd.limit(0), "").count() == 0


def test_tightest_compatible_bin_is_taken():
    sizes, sources = [60, 50, 40, 40, 10], ["a", "b", "a", "c", "a"]
    assert packing.pack(sizes, sources, [1, 2, 1, 3, 4], 100, 2) == [(0, 0), (1, 0), (1, 50), (0, 60), (1, 90)]
    places = packing.pack([10] * 6, ["a"] * 6, list(range(6)), 100, 2)
    assert len({b for b, _ in places}) == 3                    # two of a source in each bin


def test_packing_keeps_every_word_and_every_rule(spark, odd):
    docs = odd.selectExpr("doc_id", "size(filter(split(coalesce(text, ''), '[ \\n\\t]+'), w -> w != '')) + 0L size", "source",
                          "doc_id cluster", "text")
    rows = packing.pack_documents(docs, capacity=100).collect()
    assert sum(r["words"] for r in rows) == docs.agg(F.sum("size")).first()[0]
    assert "".join(r["text"] for r in sorted((r for r in rows if r["doc_id"] == 5), key=lambda r: r["start"])) == "word " * 9000
    room = {}
    for r in sorted(rows, key=lambda r: (r["bin_id"], r["position"], r["words"])):
        assert r["position"] == room.get(r["bin_id"], 0)
        room[r["bin_id"]] = r["position"] + r["words"]
    assert max(room.values()) <= 100
    ones = [r["bin_id"] for r in rows if r["doc_id"] == 1]
    assert len(ones) == 2 and len(set(ones)) == 2
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_large_ids_stay_as_they_are_beside_missing_ones(spark):
    large = (1 << 53) + 1
    docs = spark.createDataFrame([(large, 2, "a", None, "b c"), (None, 2, "a", None, "d e"), (large + 1, 150, "a", 1, "w " * 150)],
                                 "doc_id long, size long, source string, cluster long, text string")
    rows = packing.pack_documents(docs, capacity=100).collect()
    assert sorted((r["doc_id"] or 0, r["start"], r["text"]) for r in rows) == [
        (0, 0, "d e"), (large, 0, "b c"), (large + 1, 0, "w " * 100), (large + 1, 100, "w " * 50)]


PAGE = """<!DOCTYPE html><head><title>Tab</title><style>p{}</style></head><body><p>One <b>two</b>
three<p>Four<br>five<ul><li>a<li>b</ul><ol start=3><li>x<li>y</ol><table><caption>Cap</caption><tr><th>Name<th>N<tr>
<td>Ann &amp; Bo<td>1<tr><td>C<td hidden>2<td>3</table><div style="display:none">no</div><div>x</div><div>y &lt;z</div>
<pre>a
  b</pre><script>var a="</p>"</script>end <!-- no --> <a href="a>b">link</a>"""

RENDERED = """One two three

Four
five

- a
- b

3. x
4. y

Cap
Name      N
Ann & Bo  1
C         3

x
y <z

a
  b

end link"""


def test_page_is_laid_out(spark):
    assert html_text.html_text(PAGE) == RENDERED
    pages = spark.createDataFrame([(1, PAGE, "u"), (2, None, "u"), (3, "", None), (4, "plain < text", "u"),
                                   (5, "<div>" * 5000 + "deep", "u")], "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert found == {1: RENDERED, 2: None, 3: "", 4: "plain < text", 5: "deep"}


def test_only_hidden_elements_are_left_out():
    for tag in ('<b title="a hidden gem">', '<b class="box hidden lg">', '<b style="overflow: hidden !important">',
                '<b data-style="display:none">', '<b hidden style="display: inline">'):
        assert html_text.html_text(f"{tag}seen</b>") == "seen", tag
    for tag in ("<b hidden>", '<b class=x HIDDEN="">', "<b style='color:red; Display : none'>", "<b style=visibility:hidden>"):
        assert html_text.html_text(f"{tag}unseen</b>") == "", tag
    shown = html_text.html_text("<math><mi>x</mi><mo>=</mo><mn>2</mn></math> <svg><defs/><title>no</title><text>Label</text></svg>"
                                "<select><option>One<option>Two</select>")
    assert shown == "x=2 Label\nOne\nTwo"


def test_stray_quotes_and_tables_in_tables():
    assert html_text.html_text('<a href="x"">one</a> and <a title=\'a>b\' href="y">two</a>') == "one and two"
    nested = html_text.html_text("<table><tr><td>a<td>b" * 3000 + "deep")
    assert nested.split() == ["a", *["b", "a"] * 2999, "bdeep"]


def test_cells_that_span_columns_and_rows_keep_the_others_in_place():
    table = ("<table><tr><th rowspan=2>Team<th colspan=2>Points<th>Rank<tr><td>home<td>away<td>now"
             "<tr><td>Reds<td>10<td>7<td>1<tr><td colspan='3'>all others together<td>2</table>")
    assert html_text.html_text(table).split("\n") == ["Team  Points         Rank",
                                                      "      home  away     now",
                                                      "Reds  10    7        1",
                                                      "all others together  2"]
    odd = "<table><tr><td rowspan=0>a<td colspan=x>b<td colspan=-3>c<tr><td>d<td colspan=99999999999>e<tr><td>f</table>"
    assert html_text.html_text(odd) == "a  b  c\n   d  e\n   f"


def test_tables_of_any_depth_and_width_keep_all_text_without_much_padding():
    deep = html_text.html_text("<table><tr><td>a<td>b" * 3000 + "deep")
    assert deep.split() == ["a", "b"] * 2999 + ["a", "bdeep"]
    wide = html_text.html_text("<table><tr><td>" + "long " * 20000 + "<td>end" + "<tr><td>x<td>y" * 2000)
    assert wide.startswith("long long") and wide.split("\n")[1:] == ["x  y"] * 2000
    stairs = html_text.html_text("<table>" + "<tr><td rowspan=9999>a" * 2000)
    assert stairs.split() == ["a"] * 2000 and len(stairs) < 2000 * 210


def test_what_a_browser_hides_and_shows():
    sheet = """<style>/* p{display:none} */ .gone, #no {display:none} p.ghost{visibility:hidden} .gone.back{display:block}
               @media print {b{display:none}} @media screen{i{display:none}} a:hover, div a{display:none}</style>"""
    for page, text in {
            sheet + "<p class='x gone'>1</p><p class='gone back'>2 <b>b</b><i>i</i> <a>a</a></p>": "2 b a",
            sheet + "<div class=ghost>3</div><p class=ghost>4<span style='visibility:visible'>5</span>": "3\n\n5",
            sheet + "<u id=no>6</u><u id=yes>7</u><u id=no style='display:inline'>8</u>": "78",
            "<ol style='visibility:hidden'><li>a<li style='visibility:visible'>b</ol>": "2. b",
            "<textarea>a &amp; b <i></textarea>": "a & b <i>",
            "<details>x<summary>More</summary>body</details>": "More",
            "<details open><summary>More</summary>body</details>": "More\nbody",
            "<dialog>no</dialog><dialog open>yes</dialog>": "yes",
            "Go: <input type=submit value='Send &amp; close'><input type=reset><input type=hidden value=z>": "Go: Send & close Reset",
    }.items():
        assert html_text.html_text(page) == text, page
