"""Token packing by exact round trip, page text on known pages, vector search by recall."""

from __future__ import annotations

import base64
import os

import numpy as np

from inspectra.llm import html_text, packing, vector_search
from inspectra.llm.jobs import vocabulary_file


def test_packed_rows_hold_every_text_without_loss(spark):
    texts = ["", None, "one word", " lead", "two  spaces\n\nand lines ", "é" * 50, "long text " * 900, "don't", "　x y"] * 2
    rows = packing.packed_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1),
                                 vocabulary_file(), row_tokens=256).collect()
    with open(vocabulary_file(), "rb") as file:
        words = {int(b): base64.b64decode(a) for a, b in map(bytes.split, file)}
    pieces: dict = {}
    for row in rows:
        assert len(row.input_ids) == 256 and row.position_resets == row.cu_seqlens[:-1]
        for doc, offset, a, b in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            pieces.setdefault(doc, {})[offset] = row.input_ids[a:b]
    for k, text in enumerate(texts):
        ids = [i for _, piece in sorted(pieces[k].items()) for i in piece]
        assert ids[-1] not in words and b"".join(words[i] for i in ids[:-1]).decode() == (text or "")
    used = sum(row.cu_seqlens[-1] for row in rows)
    assert len(rows) == -(-used // 256)


def test_best_fit_fills_the_tightest_row():
    rows = packing.best_fit(np.array([3, 7, 5, 5, 10, 1]), 10)
    assert sorted(map(sorted, rows)) == [[0, 1], [2, 3], [4], [5]]


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><div class="masthead"><p>Site</p></div>
      <nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="content"><h1>Title &amp; more</h1>
      <p>First <b>bold</b>&nbsp; paragraph of the article, which says a few things.<p>Second one,<br>with a break.
      <script>var x = "</p>";</script></div><div class="comments"><div class="reply"><p>I liked it a lot.</p></div></div>
      <footer>Some address</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (3, "u", ""), (4, "u", "<p")],
                                  "page_id long, url string, html string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in html_text.page_texts(pages).collect())
    text = ("Title & more\n\nFirst bold paragraph of the article, which says a few things.\n\nSecond one, with a break.")
    assert got[0] == (1, text, len(text)) and [g[0] for g in got] == [1, 2, 3, 3, 4] and got[1][1] == got[2][1] == ""


def test_nearest_vectors_reach_the_promised_recall(spark):
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 16)) / 2).astype(np.float32)
    points[1:60] = points[0]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0]), (9005, [])]
    table = spark.createDataFrame([*((i, p.tolist()) for i, p in enumerate(points)), *odd], "vec_id long, embedding array<float>")
    found: dict = {}
    for r in vector_search.nearest_vectors(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query, near in found.items():
        gap = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        gap[query] = np.inf
        hits += len({v for v, _ in near} & set(np.argsort(gap, kind="stable")[:10].tolist()))
        assert all(score == gap[v] for v, score in near)
    assert len(found) == 30 and hits >= 270 and all(len(near) == 10 for near in found.values())
    assert [v for v, _ in found[0]] == list(range(1, 11))
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0


def test_plain_pages_give_their_text_without_telling_names(spark):
    first = "The surveyor walked through every room and wrote down what had to be repaired before winter. " * 3
    both = f"<p>{first}</p><p>A second paragraph tells how long the work took and who paid for it in the end.</p>"
    menu = "<div><ul>" + "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(7)) + "</ul></div>"
    pages = [first, f"<p>{first}</p>", f"<div>{first}</div>", f"<div>{both}</div>",
             f"<table><tr><td>{menu}</td><td>{both}</td></tr></table>", f'<div class="page"><div class="col">{both}</div></div>',
             f"<html><body>{menu}<div>{both}</div><div>Imprint 2024</div></body></html>"]
    texts = html_text.main_texts(pages, html_text.fit_main_text_model(spark))
    assert texts[:3] == [first.strip()] * 3
    assert texts[3:] == [first.strip() + "\n\n" + both.split("<p>")[2].removesuffix("</p>")] * 4
