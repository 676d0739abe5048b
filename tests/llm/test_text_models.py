"""Text rules by brute force; classifiers by their accuracy on held-out documents."""

import random
import re
import string
import time
import zlib

import pytest

from passflow.llm.compression_rules import judge_texts
from passflow.llm.jobs import quality_scores, text_rules, toxicity_scores
from passflow.llm.main_text import extract_main_text, main_text
from passflow.llm.quality_model import fit_quality, keep_good, score_quality, with_statistics
from passflow.llm.toxicity import fit_toxicity, score_toxicity
from tests.conftest import tables_at

WORD = re.compile(r"[^\x20\x09-\x0D]+")
JUNK = string.ascii_letters + string.digits + " "


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    inside = {i + j for places in windows.values() if len(places) > 1 for i in places for j in range(8)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(inside), failed


def check_rules(rows, docs):
    assert len(rows) == len(docs)
    for r in rows:
        want = plain_counts(docs[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want
        assert not (r.base_failed and r.kept)


def test_rules_on_a_whole_table(spark):
    root = tables_at("sf0.01")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = text_rules(spark, root).collect()
    check_rules(rows, docs)
    good = {r.doc_id for r in spark.read.parquet(f"{root}/labels.parquet").collect() if r.quality == 1}
    assert all(r.kept or r.base_failed for r in rows if r.doc_id in good)


def test_rules_on_odd_texts(spark):
    """Made-up texts; the last two are repetitive and random in a way that only compression shows."""
    random = "".join(chr(33 + zlib.crc32(str(i).encode()) % 90) + " " * (i % 9 == 0) for i in range(3000))
    texts = [None, "", "a b", "x\x85y   é\n\n \n" * 4, "one\ntwo\none\n one\n" * 3, "w " * 500, "1 2 3 4 5 6 7 8 9 " * 2 + "a b c d e f g h i j k l", " ".join(f"{'ab' * 30}{i}" for i in range(200)), random]
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "doc_id long, text string, ratio double")
    rows = judge_texts(docs).orderBy("doc_id").collect()
    check_rules(rows, dict(enumerate(texts)))
    assert [r.kept for r in rows[-2:]] == [False, False] and not rows[-2].base_failed and not rows[-1].base_failed
    assert judge_texts(docs.limit(0)).count() == 0


def test_random_characters_behind_prose(spark):
    """Texts of a table, cut to 4100 bytes, with made-up random characters behind them."""
    letters = random.Random(7)
    docs = spark.read.parquet(f"{tables_at('sf0.01')}/documents.parquet").orderBy("doc_id")
    prose = [(r.doc_id, r.text.encode()[:4100].decode(errors="ignore")) for r in judge_texts(docs).where("kept and length(text) > 4100").collect()]
    prose = [r.asDict() for r in judge_texts(spark.createDataFrame(prose, "doc_id long, text string")).where("kept").collect()]
    junk = [(r["doc_id"], r["text"] + "".join(letters.choices(JUNK, k=4000))) for r in prose]
    rows = judge_texts(spark.createDataFrame(junk, "doc_id long, text string")).collect()
    assert len(rows) > 50 and not any(r.kept or r.base_failed for r in rows)


@pytest.mark.parametrize(("job", "label"), [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, job, label):
    root = tables_at("sf0.1")
    truth = {r.doc_id: r[label] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = job(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [(r.predicted, truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth]
    assert sum(p == t for p, t in held) / len(held) > 0.97
    found = [p for p, t in held if t]
    assert sum(found) / len(found) > 0.85


def test_classifiers_take_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, None, 1), (None, "x", 2), (2, "a " * 9000, 3)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1, None), (2, None, 1), (None, 0, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        model = fit_quality(with_statistics(docs), known)
        assert score_quality(with_statistics(docs), model).count() == 4
        assert keep_good(docs, model, 0.0).columns == docs.columns
        assert score_toxicity(docs, fit_toxicity(docs, known)).where("score between 0 and 1").count() == 4
    assert score_quality(with_statistics(docs.limit(0)), model).count() == 0


def test_disguised_words_are_restored(spark):
    """Made-up insults in plain texts are learnt, then disguised."""
    plain = "the weather over the hills was calm and the river ran along the old road"
    texts = [(i, f"{plain} number {i}" + (" you " + ("idiot", "moron")[i % 8 == 0] if i % 4 == 0 else " you")) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i, _ in texts], "doc_id long, quality int, toxic int")
    model = fit_toxicity(docs, labels)
    for word in ("idiot", "1d10t", "id!ot", "iiidiiiot", "i d i o t", "i.d.i.o.t", "M0R0N!!", "m-o-r-o-n", "IDIOT,"):
        assert model.score(f"{plain} {word} today") >= 0.3, word
    for clean in (plain, "", "route 66 to the 2nd river at 10.30, call 555-0100", "a b c d e f g"):
        assert model.score(clean) < 0.3


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div id="top-menu"><a>Home</a> <a>News</a></div>
<div class="cookie-notice">We use cookies</div>%s<div class="comments"><p>First!</p><p>A long comment about it all</p></div>
<form>Name</form><footer>&copy; me</footer><script>var a="<p>x</p>";</script></body></html>"""


def test_main_text():
    """Made-up pages with and without a marked article."""
    body = "<h1>Head&amp;line</h1><p>One\n  two <b>three</b><p>four<br>five<ul><li>six</li></ul><div class='ad'>buy</div><p>seven&#33;</p>"
    want = "Head&line One two three four five six seven!"
    assert main_text(PAGE % f"<article>{body}</article>") == want
    assert main_text(PAGE % f"<div class=content>{body}</div>") == want
    assert main_text("") == main_text("<p> </p>") == main_text("<nav>a</nav>") == ""
    assert main_text("plain text &lt;b&gt;") == "plain text <b>"
    long = "word " * 50_000
    assert main_text(PAGE % f"<main><p>{long}</p></main>") == long.strip()


def test_article_around_a_list_of_links():
    """Made-up pages whose article is interrupted by furniture."""
    links = "<ul class=related><li>one</li><li>two</li><li>three</li></ul>"
    for tag in ("div", "article"):
        assert main_text(PAGE % f"<{tag}><p>The first part</p>{links}<p>and the second</p></{tag}>") == "The first part and the second"


def test_all_marked_articles_stay():
    """A made-up page whose second article comes after lines of no article."""
    apart = "<p>x</p>" * 4
    assert main_text(f"<article><p>A long text about it all</p></article>{apart}<article>Second part</article>") == "A long text about it all Second part"


def test_page_without_marks_loses_its_menus():
    """A made-up page of plain elements: text surges after the menu and dives before the last links."""
    lines = lambda *texts: "".join(f"<div>{t}</div>" for t in texts)
    prose = ["A long first paragraph of text. " * 8, "Another one follows here. " * 6]
    article = f"<h1>Title</h1><p>{prose[0]}</p><ul><li>one</li><li>two</li><li>three</li><li>four</li></ul><p>{prose[1]}</p><p>The end.</p>"
    links = lines(*[f"<a href=x>{t}</a>" for t in ("Imprint", "Terms", "Privacy", "Jobs")])
    want = f"Title {prose[0].strip()} one two three four {prose[1].strip()} The end."
    assert main_text(lines("Home", "News", "About us", "Contact") + article + links) == want


def test_names_count_as_a_whole():
    """Made-up sections: one is named after furniture, the other only in part."""
    assert main_text("<article><p>One</p><section class='related-work'>two</section><div class='related-links'>three</div></article>") == "One two"


def test_broken_markup_takes_one_pass():
    """Made-up pages of up to a megabyte: unclosed tags, stray ends, deep nesting."""
    start = time.process_time()
    for page in ("<a " * 300_000, "<div>" * 100_000 + "</b>" * 100_000, "<b x>" + "<div>" * 100_000 + "</b>" * 100_000, '<a x="' * 100_001 + ">"):
        main_text(page)
    assert time.process_time() - start < 10


def test_main_text_of_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "<p>é e</p>", "x"), (2, None, "<p>é e</p>", "x")], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_main_text(pages).select("page_id", "text", "n_chars").collect())) == [(1, "", 0), (2, "é e", 3), (2, "é e", 3)]
