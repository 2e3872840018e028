import datetime
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlab.llm import labelled_pages, page_text, url_lists

MODEL = page_text.TreeModel(page_text.labelled_pages())

# Invented pages for the tests.
ARTICLE = "The river rose again overnight and the ferry stayed in the harbour until noon."
PAGES = [
    (f"<body><nav><a href=/>Home</a></nav><article><h1>Flood</h1><p>{ARTICLE}<p>Short.</article>"
     "<footer>Imprint</footer>", f"Flood\n{ARTICLE}\nShort."),
    (f"<div class='menu'><a href=1>x</a></div><div class='content post'><p>{ARTICLE}</p><p>a &lt; b"
     f"\n\n c</p><script>var p='<p>no</p>'</script></div><div class='comments'><p>{ARTICLE}</p></div>",
     f"{ARTICLE}\na < b c"),
    *((f"<html><head><title>T</title><noscript><img src=x></noscript><style>p {{}}</style>{start}"
       f"<article><h1>Flood</h1><p>{ARTICLE}</p></article>", f"Flood\n{ARTICLE}")
      for start in ("<body>", "", "</head><body>")),
    ("", ""), (None, ""), ("no markup at all", ""), ("<p", ""),
]


@pytest.mark.parametrize("html,expected", PAGES)
def test_main_text(html, expected):
    assert page_text.main_text(html, MODEL) == expected


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([
    "<p>", "</p>", "<![", "]]>", "<![endif]-->", "<!--", "-->", "<div class=x", ">", "</", "<!", "<?", "&#", "&amp",
    "<script>", "</script>", "<ul><li>", "</b>", "<table><td>", "text", "\x00", "<a href='", "]", "[x]", "<head>"]),
    max_size=30))
def test_broken_markup_never_fails(parts):
    assert isinstance(page_text.main_text("".join(parts), MODEL), str)


@pytest.mark.parametrize("html", [
    f"<body><p>{ARTICLE}</p><p>Short.</p></body>", f"<html><p>{ARTICLE}<p>Short.",
    f"<head><title>T</title></head><div><p>{ARTICLE}</p><p>Short.</p></div>"])
def test_plain_pages_keep_their_text(html):
    assert page_text.main_text(html, MODEL) == f"{ARTICLE}\nShort."


def test_callers_can_label_pages(spark):
    page = "<body><nav><p>{0}</p></nav><article class=zine><p>{0}</p></article></body>"
    own = ("<body><nav data-main><p>{0}</p><p>{0}</p></nav><article class=zine><p>{0}</p></article></body>").format(ARTICLE)
    df = spark.createDataFrame([(1, "u", page.format(ARTICLE).replace("<nav><p>", "<nav><p>Menu: "))],
                               "page_id LONG, url STRING, html STRING")
    assert page_text.extract(df).first().text == ARTICLE
    assert page_text.extract(df, labelled=[own] * 60).first().text == f"Menu: {ARTICLE}"


def test_unknown_sections_are_no_text():
    html = f"<article><h1>Flood</h1><p>{ARTICLE}<![foo[x]]> <![endif]--></p></article>"
    assert page_text.main_text(html, MODEL) == f"Flood\n{ARTICLE}"


def test_unmatched_end_tags_take_little_time():
    start = time.process_time()
    page_text.Page("<b><i>" * 20_000 + "</u>x" * 200_000)
    assert time.process_time() - start < 10


def test_model_explains_its_labelled_pages():
    wrong = total = 0
    for held in range(len(labelled_pages.LAYOUTS)):
        page, main = page_text.Page(labelled_pages.pages()[held]), []
        for node, chance in enumerate(MODEL.marginals(page)):
            above = main[page.parent[node]] if node else False
            marks = page.marks[node]
            main.append("data-main" in marks or (above and "data-extra" not in marks))
            wrong += (chance >= 0.5) != main[node]
            total += 1
    assert wrong <= 0.05 * total


def test_marginals_match_enumeration():
    page = page_text.Page("<body><div class=post><p>One two three</p></div><p>x</p>")
    n = len(page.tag)
    evidence = [sum(MODEL.evidence.get(f, 0.0) for f in found) for found in page_text.features(page)]
    weight, main = 0.0, [0.0] * n
    for case in range(0, 1 << n, 2):  # the root is never main text
        state = [case >> v & 1 for v in range(n)]
        w = 2.718281828459045 ** sum(e for e, s in zip(evidence, state) if s)
        for v in range(1, n):
            w *= MODEL.step[state[page.parent[v]]][state[v]]
        weight += w
        main = [m + w * s for m, s in zip(main, state)]
    assert MODEL.marginals(page) == pytest.approx([m / weight for m in main])


def test_extract_keeps_every_row(spark):
    rows = [(i, f"http://x/{i}", html, "t") for i, (html, _) in enumerate(PAGES)]
    df = spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING, text STRING")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract(df).collect()}
    assert got == {i: (text, len(text)) for i, (_, text) in enumerate(PAGES)}


def test_long_entries_cover_their_sub_domains(spark):
    day, domain = datetime.date(2024, 1, 1), ".".join("abcdefghijklmn") + ".org"
    changes = spark.createDataFrame([("adult", domain, day, True)],
                                    "list_name STRING, domain STRING, changed_on DATE, listed BOOLEAN")
    captures = spark.createDataFrame([(f"http://x.y.{domain}/", day)], "url STRING, fetched_on DATE")
    assert url_lists.judge_captures(captures, changes).first().blocked


def test_entries_count_only_while_active(spark):
    day = datetime.date
    changes = spark.createDataFrame([
        ("adult", "bad.org", day(2024, 1, 10), True), ("adult", "Bad.org", day(2024, 3, 1), False),
        ("bets", "www.bad.org", day(2024, 2, 5), True), ("bets", None, day(2024, 2, 5), True),
        ("adult", "org.uk", day(2024, 1, 1), True)],
        "list_name STRING, domain STRING, changed_on DATE, listed BOOLEAN")
    rows = [(1, "http://www.BAD.org/x", day(2024, 1, 9), ""), (2, "http://www.bad.org:80/x", day(2024, 1, 10), ""),
            (3, "//u@www.bad.org.", day(2024, 2, 29), ""), (4, "https://bad.org", day(2024, 3, 1), ""),
            (5, "https://www.bad.org?q", day(2024, 7, 1), ""), (6, "https://notbad.org", day(2024, 2, 1), ""),
            (7, None, day(2024, 2, 1), ""), (8, "https://bad.org", None, ""), (9, "junk", day(2024, 2, 1), "")]
    captures = spark.createDataFrame(rows, "page_id LONG, url STRING, fetched_on DATE, matches STRING")
    got = {r.page_id: sorted(m.list_name for m in r.matches)
           for r in url_lists.judge_captures(captures, changes).collect()}
    assert got == {1: [], 2: ["adult"], 3: ["adult", "bets"], 4: [], 5: ["bets"], 6: [], 7: [], 8: [], 9: []}
    assert url_lists.judge_captures(captures.limit(0), changes).count() == 0
    assert url_lists.judge_captures(captures, changes.limit(0)).filter("blocked").count() == 0
