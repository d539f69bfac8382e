"""Main text of pages with varied content and omitted end tags, and slots against brute force; all pages are made up."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from ledgerloom.llm import main_text as mt

PAGES = "page_id long, url string, html string"


def varied_page(rng, number):
    """A page with its own sequence of blocks, and the text that should come out."""
    def words(n):
        return " ".join(f"{rng.choice('alpha beta gamma delta'.split())}{rng.randrange(999)}" for _ in range(n))

    blocks, html = [words(5)], []
    for _ in range(rng.randrange(4, 30)):
        own = [words(rng.randrange(3, 15)) for _ in range(2)]
        form = rng.choice(["<p>{}</p><p>{}</p>", "<h2>{}</h2><p>{}", "<ul><li>{}<li>{}</ul>", "<table><tr><td>{}<td>{}</table>",
                           "<blockquote><p>{}</blockquote><pre>{}</pre>", "<dl><dt>{}<dd>{}</dl>"])
        blocks += own
        html.append(form.format(*own))
    return ((number, f"http://varied.example/{number}", "<html><head><title>Site</title><body><div><a href=/>Home</a> <a>News</a></div>"
             f"<div class=c1><h1>{blocks[0]}</h1>{''.join(html)}</div><footer>Imprint</footer>"), "\n\n".join(blocks))


def test_a_host_of_varied_pages(spark, monkeypatch):
    monkeypatch.setattr(mt, "STREAMS_A_TASK", 50)
    rng = random.Random(4)
    pages = [varied_page(rng, k) for k in range(300)]
    got = mt.page_texts(spark.createDataFrame([p for p, _ in pages], PAGES)).collect()
    assert {r.page_id: r.text for r in got} == {p[0]: text for p, text in pages}


def test_omitted_end_tags():
    def text(html):
        return mt.main_text(html).split("\n\n")

    assert text('<article><h1>T</h1><p class="notice">Note<p>First<p>Second</article>After') == ["T", "First", "Second"]
    assert text("<html><head><title>t</title><meta charset=x><body><div><p>Hello<p>World</div>") == ["Hello", "World"]
    assert text("<title>t</title><p>Hello") == ["Hello"]
    assert text('<ul><li class="share">Share<li>One<ul><li>Two</ul><li>Three</ul>') == ["One", "Two", "Three"]
    assert text('<main><table><tr><td class=ad>Ad<td>One<tr><td>Two</table><p>Three</main>') == ["One", "Two", "Three"]
    assert text('<article><p>One <span class="ad">Ad <span>more</span></p><p>Two</p></article>') == ["One", "Two"]
    assert text("<article><p>One</b></i> two</div><p>Three") == ["One two", "Three"]
    assert text("") == text("<nav>x") == [""]


def fits(wrapper, tokens):
    """Whether tokens fit a wrapper, by trying every way through it."""
    places = [(k, n, t) for k, (part, _) in enumerate(wrapper) for n, t in enumerate(part if isinstance(part, tuple) else (part,))]

    def rest(at, left):
        if not left:
            return True
        for there, (k, n, token) in enumerate(places):
            same_group = at >= 0 and places[at][0] == k and isinstance(wrapper[k][0], tuple)
            if token == left[0] and (there > at or same_group) and rest(there, left[1:]):
                return True
        return False

    return rest(-1, tokens)


def test_slots_against_brute_force():
    rng = random.Random(6)
    for _ in range(300):
        wrapper = [(tuple(rng.choices("abc", k=2)) if rng.random() < 0.3 else rng.choice("abc."), True) for _ in range(6)]
        assert mt.parsed(mt.written(wrapper)) == wrapper
        slots = mt.Slots(wrapper)
        for tokens in itertools.islice(itertools.product("abc.", repeat=4), rng.randrange(5), None, 7):
            filled = slots.fill(list(tokens))
            assert (filled is not None) == fits(wrapper, list(tokens))
            assert filled is None or filled == sorted(filled) and all(t in wrapper[k][0] for k, t in zip(filled, tokens))


def test_a_learned_wrapper_fits_all_its_streams():
    rng = random.Random(8)
    streams = [mt.fold_repeats(rng.choices(["p", "/p", ".", "h2", "/h2", "div+"], k=rng.randrange(1, 40))) for _ in range(200)]
    halves = [mt.learn_wrapper(mt.written([(t, False) for t in s]) for s in part) for part in (streams[:90], streams[90:])]
    slots = mt.Slots(mt.parsed(mt.learn_wrapper(halves)))
    assert all(slots.fill([t for p in s for t in (p if isinstance(p, tuple) else [p])]) for s in streams)


def test_odd_pages_and_clashing_columns(spark):
    rows = [(1, None, None), (2, "no host", ""), (3, None, "<p>"), (3, None, "<p>"), (4, "http://a/b", "plain &amp; simple"),
            (5, "http://a/c", "<p>long " + "word " * 200_000)]
    table = spark.createDataFrame(rows, PAGES).withColumns({"host": F.lit(1), "wrapper": F.lit("x"), "text": F.lit("y")})
    got = {(r.page_id, r.url): (r.text, r.n_chars) for r in mt.page_texts(table).collect()}
    assert got.pop((5, "http://a/c"))[1] == 4 + 5 * 200_000
    assert got == {(1, None): ("", 0), (2, "no host"): ("", 0), (3, None): ("", 0), (4, "http://a/b"): ("plain & simple", 14)}
    assert mt.page_texts(table.limit(0)).collect() == []
