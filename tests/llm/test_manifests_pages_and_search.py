"""Dataset manifests, main texts and ranked search against plain statements of their rules, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martloom.llm import manifest, ranking, templates


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _plain_proofs(groups: dict[str, list[tuple[str, str]]]) -> tuple[str, dict[str, tuple]]:
    """Root and, by leaf name, subroot, siblings and folded root. ``groups`` hold (name, digest seen) in order; a name is its own digest's text."""
    found = {name: ["", seen] for leaves in groups.values() for name, seen in leaves}

    def climb(nodes):
        while len(nodes) > 1:
            above = []
            for i in range(0, len(nodes), 8):
                run = nodes[i : i + 8]
                for j, (_, names) in enumerate(run):
                    before, after = ("".join(d for d, _ in part) for part in (run[:j], run[j + 1 :]))
                    for name in names:
                        found[name] = [found[name][0] + before + after, _hash(before + found[name][1] + after)]
                above.append((_hash("".join(d for d, _ in run)), [n for _, names in run for n in names]))
            nodes = above
        return nodes[0]

    subroots = [climb([(_hash(name), [name]) for name, _ in leaves]) for leaves in groups.values()]
    root = climb(subroots)[0]
    return root, {name: (sub, *found[name]) for sub, names in subroots for name in names}


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "a": 8, "b": 1, "é": 150}, {f"g{i:02}": 1 + i % 3 for i in range(20)}])
def test_every_changed_row_misses_the_root(spark, sizes):
    rows = [(f"{g}{i}", g, i, _hash(f"{g}{i}"), _hash("changed") if i % 3 == 1 else None) for g, n in sizes.items() for i in range(n)]
    groups = {g: [(r[0], r[4] or r[3]) for r in rows if r[1] == g] for g in sizes}
    root, plain = _plain_proofs(groups)
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "tree string, part string, n int, leaf string, seen string").repartition(4)
    found = manifest.check(manifest.build(table, "part", "n")).collect()
    assert {r.root for r in found} == {root} and len(found) == len(rows)
    assert {r.tree: (r.subroot, r.siblings, r.folded_root) for r in found} == plain
    assert all((r.folded_root == root) == (r.n % 3 != 1) for r in found)


def test_manifest_of_odd_rows(spark):
    schema = "id int, part string, text string"
    odd = spark.createDataFrame([(1, None, None), (1, None, None), (None, None, ""), (2, "", "-"), (3, "x", "1:a")], schema)
    digest = manifest.row_digest([F.col("id"), F.col("part"), F.col("text")])
    table = odd.withColumn("leaf", digest).withColumn("seen", F.lit(None).cast("string"))
    found = manifest.check(manifest.build(table, "part", "id")).collect()
    assert len(found) == 5 and all(r.folded_root == r.root for r in found)
    assert {r.leaf for r in found if r.id == 1} == {_hash("1:1--")}
    assert manifest.check(manifest.build(table.limit(0), "part", "id")).count() == 0


def _plain_ranking(docs, items, k):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(words(t))) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in dict.fromkeys(items):
        weights = [(t, math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))) for t in words(text)]
        scores = [
            (-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * c.total() * n // total))) for t, w in weights if c[t]), i is None, i)
            for i, c in counts
        ]
        found += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(found, key=str)


def test_ranked_search_matches_scoring_every_document(spark):
    rng = random.Random(3)
    words = ["the", "Of", "é", "ÀB", "x9", *(f"w{i}" for i in range(300))]
    prose = lambda n: " ".join(words[min(int(rng.expovariate(0.02)), 304)] + rng.choice(["", ".", "\n"]) for _ in range(n))
    docs = [(i, prose(rng.randrange(1, 60))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "... \t"), (None, docs[7][1]), (2003, prose(30_000))]
    items = [(i, prose(12)) for i in range(20)] + [(50, docs[7][1]), (50, docs[7][1]), (51, ""), (52, None), (53, "unheard"), (None, "w1 w1 w2")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(5)
    queries = spark.createDataFrame(items, "item_id int, text string")
    assert sorted(map(tuple, ranking.search(table, queries, k=5).collect()), key=str) == _plain_ranking(docs, items, 5)
    assert ranking.search(table.limit(0), queries).count() == ranking.search(table, queries.limit(0)).count() == 0


def test_search_stops_making_accumulators_without_losing_documents():
    rng = np.random.default_rng(0)
    held = [np.flatnonzero(rng.random(2000) < share) for share in (0.01, 0.05, 0.3, 0.9)]
    shares = [rng.integers(1, 100, len(h)) for h in held]
    part = ranking.Postings(
        np.arange(2000), np.zeros(2000, bool), np.cumsum([0, *map(len, held)]), np.concatenate(held), np.concatenate(shares)
    )
    factors, scores = [900, 400, 20, 1], np.zeros(2000, np.int64)
    for factor, h, s in zip(factors, held, shares):
        scores[h] += factor * s
    best = ranking.Best(10)
    part.search(list(enumerate(factors)), best)
    order = np.lexsort((np.arange(2000), -scores))[:10]
    assert best.ids.tolist() == order.tolist() and best.scores.tolist() == scores[order].tolist()


def _page(i: int, story: str) -> str:
    return (
        f"<html><head><title>t{i}</title><script>if (a<b) x('<p>')</script></head><body><div class=top><ul class='main-menu'><li>m{i}</ul></div>"
        f"<div id=c><div class=story><h2>Title {i}</h2><p>{story}<p>Sent from our office</div><div class=promo>Buy {i}</div></div>"
        f"<div class=end>All rights reserved</div>"
    )


def test_main_text_is_what_a_site_template_leaves_open(spark):
    stories = [f"Story &amp; <b>num</b>ber {i}<br>goes \n on &lt;here&gt; " + f"and {i} " * 20 for i in range(12)]
    rows = [(i, f"http://Site.example/{i}", _page(i, s)) for i, s in enumerate(stories)]
    rows += [
        (100, None, None), (101, "nonsense", ""), (102, "http://one.example", "<p>Only <i>this</i>&nbsp;text"),
        (103, "http://two.example/a", "<nav>x</nav><article><header>Head</header>Body<aside>no</aside></article><footer>f</footer>"),
        (104, "http://three.example/", "plain &am"),
    ]
    pages = spark.createDataFrame([*rows, rows[0]], "text int, url string, html string").repartition(4)
    found = templates.extract(pages)
    assert found.columns == ["text", "url", "_text"]
    texts = {r["text"]: r["_text"] for r in found.collect()}
    for i in range(12):
        assert texts[i] == f"Title {i} Story & number {i} goes on <here> " + (f"and {i} " * 20).strip()
    assert [texts[i] for i in range(100, 105)] == ["", "", "Only this text", "Head Body", "plain &am"]
    assert found.count() == 18 and templates.extract(pages.limit(0)).count() == 0


def test_main_text_of_a_long_page_and_of_copies_is_whole(spark):
    long = "<body><article>" + "".join(f"<p>part {i}</p>" for i in range(30_000)) + "</article>"
    rows = [(i, "http://a.example", long if i == 0 else "<article><p>Same story</article>") for i in range(30)]
    texts = dict(map(tuple, templates.extract(spark.createDataFrame(rows, "id int, url string, html string"), keep=["id"]).collect()))
    assert texts[0] == " ".join(f"part {i}" for i in range(30_000))
    assert {texts[i] for i in range(1, 30)} == {"Same story"}
