"""Near duplicates, languages, toxicity, pages and the pipeline on small made-up rows."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from pluvio.llm import html_text, jaccard, language, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars string, score string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", None, "extra") for i, t, lang in rows], SCHEMA)


def _brute_force(texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(400)]
    texts = {0: None, 1: "", 2: " \n", 3: "two words", 4: "Two  WORDS", 5: "five words in this text"}
    for base in range(6):  # copies with more and more changed words
        text = random.choice(words, 90).tolist()
        for copy in range(12):
            own = list(text)
            for at in random.integers(0, 90, copy // 2):
                own[at] = f"new{random.integers(1_000_000)}"
            texts[len(texts)] = " ".join(own)
    got = jaccard.link_documents(_docs(spark, [(i, t, "en") for i, t in texts.items()])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _brute_force(texts)


def test_copies_are_compared_once(spark, monkeypatch):
    sizes = []

    def both(pairs, sets):
        sizes.append((sets.count(), sets.select("class").distinct().count()))
        return kept(pairs, sets)

    kept = jaccard._both
    monkeypatch.setattr(jaccard, "_both", both)
    monkeypatch.setattr(jaccard, "MARKS", 64)  # so few that all copies share marked slots
    text = " ".join(f"w{i}" for i in range(60))
    docs = _docs(spark, [(i, text + " end" * (i % 2), "en") for i in range(400)])
    assert {r.component_id for r in jaccard.link_documents(docs).collect()} == {0}
    assert max(sizes) == (2, 2) and all(rows == classes for rows, classes in sizes)


def test_one_of_repeated_rows_stays(spark):
    docs = _docs(spark, [(1, "one text that stands here twice", "en")] * 2
                 + [(2, "one text that stands here twice", "en"), (3, None, None)])
    kept = jaccard.keep_first(docs, jaccard.link_documents(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3] and kept.columns == docs.columns


def test_no_documents_have_no_copies(spark):
    docs = _docs(spark, [(1, None, None)]).where("doc_id = 2")
    linked = jaccard.link_documents(docs)
    assert linked.count() == 0 and jaccard.keep_first(docs, linked).count() == 0


def test_columns_of_any_name_are_kept(spark):
    text = "one text that stands here twice"
    docs = spark.createDataFrame([(i, text, "x", "y", "z") for i in (2, 1)],
                                 "doc_id int, text string, copy string, copy_hash string, id string")
    kept = jaccard.keep_first(docs, jaccard.link_documents(docs))
    assert [tuple(r) for r in kept.collect()] == [(1, text, "x", "y", "z")]


def test_different_texts_under_one_id_stay(spark):
    copied, near = "one text that stands here twice", " ".join(f"w{i}" for i in range(60))
    docs = _docs(spark, [(1, copied, "en"), (5, copied, "en"), (5, "a text of its own under a used id", "en"),
                         (5, "and one more that nothing else is like", "en"),
                         (7, near, "en"), (7, near + " end", "en"), (8, near, "en")])
    kept = jaccard.keep_first(docs, jaccard.link_documents(docs)).collect()
    assert sorted(r.doc_id for r in kept) == [1, 5, 5, 7]
    assert copied not in [r.text for r in kept if r.doc_id == 5]


# Two invented languages with syllables of their own, and an invented insult in each.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "elb", "orn", "ung"]}


def _sentence(random, lang, extra=""):
    made = ["".join(random.choice(SYLLABLES[lang], 2)) for _ in range(30)]
    made.insert(int(random.integers(30)), extra)
    return " ".join(made)


def test_languages_on_held_out_rows(spark):
    random = np.random.default_rng(5)
    rows = [(i, _sentence(random, lang), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    docs = _docs(spark, [*rows, (500, None, "aa"), (501, "123 !?", "bb"), (502, "", None)])
    filters = language.fit_filters(docs)
    got = {r.doc_id: r for r in language.identify_languages(docs, filters).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang in rows)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (500, 501, 502))
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    kept = language.keep_identified(docs, filters)
    assert kept.columns == docs.columns and kept.count() == len(rows)
    nothing = docs.where("false")
    assert language.identify_languages(nothing, language.fit_filters(nothing)).count() == 0


def test_more_languages_than_a_filter_holds(spark):
    random = np.random.default_rng(9)
    rows = []
    for n in range(140):  # invented languages, each with words of its own
        words = ["".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(12)]
        rows += [(1000 * n + i, " ".join(random.choice(words, 30)), f"l{n:03}") for i in range(6)]
    docs = _docs(spark, rows)
    filters = language.fit_filters(docs, docs_per_language=2)
    whole = language.fit_filters(docs)
    assert len(whole.languages) == 140 and len(filters.languages) > 64
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, whole).collect()}
    assert got == {i: lang for i, _, lang in rows}


def test_toxicity_on_held_out_rows(spark):
    random = np.random.default_rng(6)
    insult = {"aa": "mukka", "bb": "grolp"}
    rows, labels = [], []
    for i in range(600):
        lang, toxic = ("aa", "bb")[i % 2], int(i % 3 == 0)
        rows.append((i, _sentence(random, lang, insult[lang] if toxic else ""), lang))
        labels.append((i, toxic))
    docs = _docs(spark, [*rows, (900, None, None), (901, "", None)])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    held = [(got[i].predicted, toxic) for i, toxic in labels if got[i].held_out]
    assert np.mean([a == b for a, b in held]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert toxicity.keep_clean(docs, model).columns == docs.columns


def test_languages_are_learnt_from_every_document(spark):
    rare = [2 * f"{a}{b}w" for a in "klmnp" for b in "aeiou"]  # made up; each stands in two of 5000 texts
    ids = [i for i in range(8000) if zlib.crc32(str(i).encode()) % 5][:5000]
    docs = _docs(spark, [(i, f"toku sela {rare[n % 2500] if n % 2500 < 25 else 'mira'}", "aa")
                         for n, i in enumerate(ids)])
    assert all(share > 0.99 for _, share in language.fit_filters(docs).identify(rare))


def test_toxicity_is_learnt_from_every_document(spark):
    random = np.random.default_rng(4)
    letters = list("abcdefghijklmnopqrstuvwxyz")
    insults = ["".join(random.choice(letters, 8)) for _ in range(300)]  # made up; each is in 16 of 9600 texts
    rows = [(i, f"{_sentence(random, 'aa')[:40]} {insults[i // 2 % 300] if i % 2 else ''}", "aa") for i in range(9600)]
    labels = spark.createDataFrame([(i, i % 2) for i, *_ in rows], "doc_id bigint, toxic int")
    docs = _docs(spark, rows)
    model = toxicity.fit_toxicity(docs, labels, docs_per_group=2000)
    right = [r.predicted == r.doc_id % 2 for r in toxicity.score_toxicity(docs, model).collect()]
    assert np.mean(right) > 0.85


def test_pipeline_packs_what_no_stage_drops(spark, tmp_path):
    random = np.random.default_rng(8)
    insult = {"aa": "mukka", "bb": "grolp"}
    rows = [(i, _sentence(random, lang, insult[lang] if i % 3 == 0 else ""), lang)
            for i in range(600) for lang in [("aa", "bb")[i % 2]]]
    near = rows[2][1] + " kato"
    odd = [(900, rows[1][1], "bb"), (901, near, "aa"), (902, None, "aa"), (903, "123 !?", None), (904, "", "bb")]
    _docs(spark, rows + odd).drop("score").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 == 0)) for i, _, _ in rows], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    clean, toxic = ({i for i, _, _ in rows if (i % 3 == 0) == bad} for bad in (False, True))
    assert len(clean - kept) <= 4 and len(toxic & kept) <= 10
    assert kept.isdisjoint({900, 901, 902, 903, 904})
    held = {i: sum(r.length for r in pieces if r.doc_id == i) for i in kept}
    assert all(r.doc_tokens == held[r.doc_id] for r in pieces)


@pytest.mark.parametrize("html,text", [
    ("<p>One<p>Two <b>bold</b>\n word<br>next", "One\n\nTwo bold word\nnext"),
    ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>", "- a\n- b\n\n  3. c"),
    ("<table><tr><th>name<th>n<tr><td>longer<td>1</table>", "name    n\nlonger  1"),
    ("<head><title>no</title></head><script>x</script><div hidden>no</div>"
     "<p style='display: none'>no</p>yes &amp; &lt;so&gt;", "yes & <so>"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"), ("", ""), ("</div><p>open <i>tags", "open tags"),
])
def test_pages_as_text(html, text):
    assert html_text.page_text(html) == text


@pytest.mark.parametrize("html,text", [
    ("<head><title>t</title><h1>A</h1><p>text", "A\n\ntext"),
    ("<html><head>\n<meta charset=utf-8><title>t</title>\n plain text", "plain text"),
    ("<head><noscript><p>no</p></noscript><template><p>no</p></template><style>x</style><p>yes", "yes"),
])
def test_content_ends_an_open_head(html, text):
    assert html_text.page_text(html) == text


@pytest.mark.parametrize("html,text", [
    ("<p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow>"
     "<annotation>x=2</annotation></semantics></math> holds.", "So x=2 holds."),
    ("<p>See<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><metadata>no</metadata>"
     "<text>north</text><text>south</text></svg></p><desc>yes</desc>", "See\nnorth\nsouth\n\nyes"),
    ("<p>Note: <textarea>a  &amp; <b>b</b><br/>\n c</textarea>", "Note: a  & <b>b</b><br/>\n c"),
    ("<select><option>red<option label=green>g<optgroup label=Dark><option>black</select>",
     "red\ngreen\nDark\nblack"),
])
def test_formulas_drawings_and_fields_are_shown(html, text):
    assert html_text.page_text(html) == text


def test_missing_pages_give_empty_texts(spark):
    pages = spark.createDataFrame([(1, None), (2, "<p>x")], "page_id bigint, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(pages).collect()} == {1: "", 2: "x"}


def test_deeply_nested_pages_render():
    assert html_text.page_text("<div>" * 5000 + "deep") == "deep"
    nested = html_text.page_text("<ul><li>" * 3000 + "deep")
    assert nested.endswith("deep")
    items = html_text.page_text("<ol>" * 50 + "<li>a<li>b" + "</ol>" * 50 + "c")
    assert items == "1. a\n2. b\n\nc"
    cells = html_text.page_text("<table><tr><td>" * 50 + "a<td>b")
    assert cells.split() == ["a", "b"]


@pytest.mark.parametrize("html,text", [
    ("<table><tr><th colspan=2>both<th>n<tr><td>a<td>b<td>1</table>", "both  n\na  b  1"),
    ("<table><tr><th colspan=2>a long heading<th>n<tr><td>a<td>b<td>1</table>",
     "a long heading  n\na  b            1"),
    ("<table><tr><td rowspan=2>x<td>1<td>2<tr><td>3<td>4<tr><td>y<td>5</table>", "x  1  2\n   3  4\ny  5"),
    ("<table><tr><td rowspan=0>x<td>1<tr><td>2<tr><td>3</table>", "x  1\n   2\n   3"),
    ("<table><tr><td colspan=odd>x<td>1<tr><td>y<td>2</table>", "x  1\ny  2"),
])
def test_cells_stand_under_their_headings(html, text):
    assert html_text.page_text(html) == text


def test_wide_tables_keep_all_text_in_proportion():
    long = " ".join(f"w{i}" for i in range(5000))
    html = f"<table><tr><td>{long}<td>end<tr><td>{'x' * 30000}<td>last" + "<tr><td>a<td>b" * 2000 + "</table>"
    text = html_text.page_text(html)
    assert sorted(text.split()) == sorted([*long.split(), "end", "x" * 30000, "last", *["a", "b"] * 2000])
    assert len(text) < 10 * len(html)
    last_column = html_text.page_text(f"<table><tr><td>a<td>{long}</table>")
    assert last_column == f"a  {long}"  # nothing stands beside it
    far = "<tr><td>" + "<td>".join(["y" * 80] * 1000) + "<tr><td colspan=999><td>z" * 1000
    assert len(html_text.page_text(f"<table>{far}</table>")) < 10 * len(far) + 500 * 1000


def test_repeated_pages_and_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>x", "a", 1), (1, "<p>x", "b", 2)],
                                  "page_id bigint, html string, text string, id int")
    assert [tuple(r) for r in html_text.extract_text(pages).collect()] == [(1, "x"), (1, "x")]
    assert html_text.extract_text(pages.where("false")).collect() == []
