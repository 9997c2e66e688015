"""Each text operator against a plain statement of its rules, on rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martloom.llm import byte_network, components, decontamination, mixing, repeats, rules, sharding, simhash, token_store, toxicity, web_archive
from martloom.session import new_workspace

SCHEMA = "doc_id long, text string, lang string, source string, quality string, place string, epoch int, last string"


def _prose(rng: random.Random, n: int) -> str:
    words = ["the", "of", "and", "to", *("".join(rng.choices("abcdefghij", k=6)) for _ in range(400))]
    return " ".join(rng.choice(words) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    base = [_prose(rng, rng.randrange(30, 300)) for _ in range(30)]
    odd = [None, None, "", " \n\t ", "one", "é" * 150, "a" * 450, "ab" * 300, "Und " * 80, "x$$$ y### " * 40]
    near = [b.replace(" the ", " a ", 1) for b in base[:5]]
    shared = [_prose(rng, 40) + base[7][:260] + _prose(rng, 40) for _ in range(4)]
    return base + odd + near + shared + base[:6] + [base[0]] * 20 + [_prose(rng, 20_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with a missing id, a repeated one, NULL sources and columns named like the operators' own."""
    rows = [(i, t, "en" if i % 3 else None, f"src{i % 4}" if i % 7 else None, "q", "p", 1, "l") for i, t in enumerate(texts)]
    rows[3] = (None, *rows[3][1:])
    return spark.createDataFrame([*rows, rows[5], rows[5]], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_rule_facts_match_a_plain_count(docs):
    for row in docs.select("text", rules.text_facts(F.col("text")).alias("f")).distinct().collect():
        words = _words(row.text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in (row.text or "").split("\n") if _words(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row.text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(row.f)[:5] == expected


def test_rules_keep_prose_and_reject_junk(docs, nothing):
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns
    texts = {r.text for r in kept.collect()}
    assert not any(t is None or "$$$" in t or t.startswith("Und") or len(t) < 20 for t in texts)
    assert {r.text for r in docs.collect() if r.text and r.text.endswith(".")} == texts
    assert rules.keep_good(nothing).count() == 0


def test_near_duplicates_match_all_pairs(docs, nothing):
    import xxhash

    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    prints = {}
    for row in docs.collect():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "").encode().split()
        grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        prints.setdefault(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)), []).append(row.doc_id)
    group = {p: {p} for p in prints}
    for p in prints:
        for q in prints:
            if bin(p ^ q).count("1") <= 2 and group[p] is not group[q]:
                group[p] |= group[q]
                for x in group[q]:
                    group[x] = group[p]
    for row in found:
        ids = [i for p in group[row.fingerprint % (1 << 64)] for i in prints[p] if i is not None]
        assert row.component_id == min(ids)
    single = simhash.one_of_each(docs)
    assert single.columns == docs.columns
    assert single.count() == len({id(g) for g in group.values()})
    assert simhash.one_of_each(nothing).count() == 0


def test_one_of_near_duplicates_without_ids_stays(spark):
    rng = random.Random(1)
    text = _prose(rng, 400)
    copies = [text, *(f"{text} {_prose(rng, 1)}" for _ in range(40))]
    rows = spark.createDataFrame([(None, t) for t in copies], "doc_id long, text string")
    found = simhash.near_duplicates(rows, group="group").collect()
    groups = {r.group for r in found}
    assert len(groups) < len({r.fingerprint for r in found})
    assert simhash.one_of_each(rows).count() == len(groups)


def test_tree_search_finds_every_link():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 63, 6000, np.uint64)
    near = points[:3000] ^ (np.uint64(1) << rng.integers(0, 64, 3000, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 3000, np.uint64))
    cluster = points[0] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))
    points = np.unique(np.concatenate([points, near, cluster]))
    i, j = simhash.links_within(points, 2)
    root = list(range(len(points)))

    def top(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a, b in zip(i.tolist(), j.tolist()):
        root[top(b)] = top(a)
    for a in range(len(points)):
        for b in np.flatnonzero(np.bitwise_count(points[a + 1 :] ^ points[a]) <= 2):
            assert top(a) == top(a + 1 + int(b))
    assert all(np.bitwise_count(points[top(a)] ^ points[a]) <= 2 or top(a) != a for a in range(len(points)))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def test_shuffle_has_exact_sizes_and_keeps_every_row(docs, nothing):
    placed = sharding.shuffle_into_shards(docs, 7)
    rows = [r.asDict() for r in placed.collect()]
    places = [r.pop("_place") for r in rows]
    assert sorted(map(repr, rows)) == sorted(repr(r.asDict()) for r in docs.collect())
    sizes = Counter(p.shard for p in places)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(p.shard, p.slot) for p in places} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert sharding.shuffle_into_shards(nothing, 7).count() == 0


def test_each_written_file_holds_one_shard(spark, tmp_path):
    sharding.shuffle_into_shards(spark.range(500).repartition(20), 3).write.parquet(f"{tmp_path}/shards")
    files = spark.read.parquet(f"{tmp_path}/shards").groupBy(F.input_file_name()).agg(
        F.countDistinct("place.shard").alias("shards"), F.count("*").alias("rows"), F.max("place.slot") - F.min("place.slot") + 1
    ).collect()
    assert len(files) == 21 and all(r.shards == 1 and r.rows == r[3] for r in files)


def test_communication_matrix_follows_its_law():
    draws = [sharding.communication_matrix([30, 50, 20], 4, seed)[0][0] for seed in range(4000)]
    assert abs(np.mean(draws) - 7.5) < 0.1
    assert abs(np.var(draws) - 30 * 0.25 * 0.75 * 70 / 99) < 0.3
    matrix = sharding.communication_matrix([30, 50, 20], 3)
    assert [sum(r) for r in matrix] == [30, 50, 20] and sorted(map(sum, zip(*matrix))) == [33, 33, 34]


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10), ("a", "y", 1000), ("b", "x", 100), ("b", "y", 100)], "top string, leaf string, room long"
    )
    shares = lambda budget: {(r.top, r.leaf): round(r.share, 6) for r in mixing.share_out(leaves, ["top", "leaf"], {}, budget).collect()}
    assert shares(200) == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 50, ("b", "y"): 50}
    assert shares(600) == {("a", "x"): 10, ("a", "y"): 390, ("b", "x"): 100, ("b", "y"): 100}


def test_mixture_meets_its_weights(docs, nothing):
    counted = docs.withColumn("n", mixing.count_tokens(F.col("text")))
    mixed = mixing.mix(counted, ["lang", "source"], {}, "n", share=0.5, passes=3)
    assert mixed.columns == [*counted.columns, "_epoch"]
    total = counted.agg(F.sum("n")).first()[0]
    longest = counted.agg(F.max("n")).first()[0]
    got = mixed.groupBy("lang", "source").agg(F.sum("n").alias("got"), F.max("_epoch").alias("epoch")).collect()
    assert total * 0.5 <= sum(r.got for r in got) <= total * 0.5 + longest * len(got)
    assert max(r.epoch for r in got) <= 3
    assert mixing.mix(nothing.withColumn("n", F.lit(1)), ["lang", "source"], {}, "n").count() == 0


def test_leaks_match_all_pairs(spark, docs, texts, nothing):
    items = [" ".join(_words(t)[4:40]) for t in texts[:6]] + ["One!", "", None, "no such words anywhere in here", " ".join(_words(texts[2])[:30]).upper() + " and one more"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    words = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    grams = lambda w, n: {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}
    expected = []
    for doc in docs.collect():
        for item, text in enumerate(items):
            n = min(5, len(words(text)))
            if n and len(grams(words(text), n) & grams(words(doc.text), n)) >= 0.8 * len(grams(words(text), n)):
                expected.append((doc.doc_id, item))
    found = [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()]
    assert Counter(found) == Counter(expected) and len({i for _, i in found}) >= 7
    clean = decontamination.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(d.doc_id not in {i for i, _ in expected} for d in docs.collect())
    assert decontamination.find_leaks(nothing, benchmark).count() == decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def _labelled(marks: list[str]) -> tuple[list[str], np.ndarray]:
    rng = random.Random(2)
    plain = [_prose(rng, rng.randrange(20, 200)) for _ in range(600)]
    labels = np.array([i % 4 == 0 for i in range(600)]).astype(int)
    return [re.sub(r"((?:\S+ ){12})", lambda m: f"{m[0]}{rng.choice(marks)} ", p) if y else p for p, y in zip(plain, labels)], labels


def test_toxicity_model_generalises(docs, nothing):
    texts, labels = _labelled(["gorp", "blarg", "snerf"])  # made-up insults
    found = [toxicity.terms(t) for t in texts]
    model = toxicity.fit(found[:400], labels[:400])
    assert ((model.scores(found[400:]) >= 0.5) == labels[400:]).mean() > 0.95
    scored = toxicity.score(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.score(nothing, model).count() == 0


@pytest.mark.parametrize("alone", [76, 194])  # with 194 each word is exactly as toxic as the average document
def test_pair_of_neutral_words_is_toxic(alone):
    rng = random.Random(3)
    marks = [(["gorp"], 1)] * 86 + [(["mel", "tov"], 1)] * 24 + [(["mel"], 0)] * alone + [(["tov"], 0)] * alone  # made-up words
    marks += [([], 0)] * (1000 - len(marks))
    found = [toxicity.terms(" ".join([_prose(rng, 30), *m])) for m, _ in marks]
    model = toxicity.fit(found, np.array([y for _, y in marks]))
    share = lambda *m: (model.scores([toxicity.terms(" ".join([_prose(rng, 30), *m])) for _ in range(200)]) >= 0.5).mean()
    assert share("mel", "tov") > 0.9 and share("gorp") > 0.9
    assert max(share("mel"), share("tov"), share()) < 0.1


def test_quality_network_generalises(docs, nothing):
    texts, labels = _labelled(["$$$ $$$", "!!! ???"])
    bodies = [t.encode() for t in texts]
    net = byte_network.fit(bodies[:400], 1 - labels[:400], steps=400)
    assert ((net.scores(bodies[400:]) >= 0.5) != labels[400:]).mean() > 0.95
    scored = byte_network.score(docs, net).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert byte_network.score(nothing, net).count() == 0
    long = " ".join(texts[:50]).encode()
    assert np.allclose(net.scores([long, b""], block=3), net.scores([long, b""]), atol=1e-5)


def test_token_store_round_trip(spark, docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    extra = ["a <|endoftext|> b", "İstanbul ΑΣ ΣΑΣ don't", "é ́ x\ty\r\n\x00 z", "日本語, テスト."]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(extra)], "doc_id long, text string"))
    folder = new_workspace(spark, "test_tokens")
    token_store.write_store(rows, folder, path, 2)
    tokenizer = Tokenizer.from_file(path)
    ids = lambda t: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
    stored = sorted(token_store.read_store(spark, folder).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, bytes(r.ids)) for r in stored) == Counter((r.doc_id, ids(r.text)) for r in rows.collect())
    assert [r.start for r in stored] == np.cumsum([0, *(r.n_tokens for r in stored)])[:-1].tolist()
    order = [-1 if r.doc_id is None else r.doc_id for r in stored]
    assert order == sorted(order)
    some = token_store.read_store(spark, folder, only=[7, 1001, 555_555]).collect()
    assert {(r.doc_id, bytes(r.ids)) for r in some} == {(r.doc_id, bytes(r.ids)) for r in stored if r.doc_id in (7, 1001)}
    empty = new_workspace(spark, "test_tokens")
    token_store.write_store(nothing, empty, path, 2)
    assert token_store.read_store(spark, empty).count() == 0


def test_operators_keep_columns_named_like_their_own(spark):
    text = "one two three four five six seven eight nine ten " * 9
    docs = spark.createDataFrame([(1, text, "b", "s", 7), (2, text + "x", "b", "s", 7)], "doc_id long, text string, body string, starts string, _print int")
    assert {r.body for r in repeats.without_repeats(docs).collect()} == {"b"}
    assert {r["_print"] for r in simhash.near_duplicates(docs, keep=["doc_id", "_print"]).collect()} == {7}
    items = spark.createDataFrame([(5, text)], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 5), (2, 5)}


def test_budget_of_parts_without_weight_goes_to_others(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 500), ("b", "x", 1000)], "domain string, lang string, room long")
    shares = mixing.share_out(leaves, ["domain", "lang"], {"lang": {"y": 0.0}}, 600).collect()
    assert {(r.domain, r.lang): r.share for r in shares} == {("a", "x"): 10.0, ("b", "x"): 590.0}


def test_ids_are_the_tokenizers_own_for_every_letter_before_a_mark():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode, kind = token_store.word_encoder(path)
    tokenizer = Tokenizer.from_file(path)
    letters = [chr(c) for c in range(33, 0x3000)]
    words = [f"Ab{c}{mark}" for c in letters for mark in ".,!"] + [f"A{c}b" for c in letters] + ["BELEDİYESİ.", "KEDİ, KÖPEK", "ΟΔΟΣ."]
    for at in range(0, len(words), 1000):
        some = words[at : at + 1000]
        plain = [np.array(x.ids, kind).tobytes() for x in tokenizer.encode_batch(some, add_special_tokens=False)]
        assert encode(some) == plain


def test_known_words_are_bounded_by_their_length(monkeypatch):
    monkeypatch.setattr(token_store, "CACHED_CHARS", 1000)
    encode, _ = token_store.word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    known = next(c.cell_contents for c in encode.__closure__ if isinstance(c.cell_contents, dict))
    first = encode(["plain words"])
    for i in range(5):
        encode([f"{i}" + "x" * 5000])
    assert len(known) < 5 and encode(["plain words"]) == first


def test_every_part_of_a_long_text_is_trained_on():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh ", k=60_000)).encode() for _ in range(2)]
    fitted = lambda first: byte_network.fit([first, texts[1]], np.array([1, 0]), steps=3).out
    before = fitted(texts[0])
    for at in range(500, 60_000, 1000):
        assert (fitted(texts[0][:at] + b"QZ#" * 60 + texts[0][at + 180 :]) != before).any()


def test_hash_index_knows_its_keys_from_strangers():
    keys = token_store.keys_of(np.arange(5000), np.zeros(5000, bool))
    pilots = token_store.build_hash(keys)
    slots = token_store.slots_of(keys, pilots, len(keys))
    assert sorted(slots) == list(range(5000))
    prints = np.zeros(5000, np.uint32)
    prints[slots] = keys.astype(np.uint32)
    strangers = token_store.keys_of(np.arange(10**6, 10**6 + 5000), np.zeros(5000, bool))
    assert (token_store.find_slots(strangers, pilots, prints) == -1).all()


def test_removed_bytes_match_a_plain_count(docs, nothing):
    rows = [((r.text or "").encode(), r.doc_id) for r in docs.collect()]
    seen = Counter(b[i : i + 200] for b, _ in rows for i in range(len(b) - 199))
    expected = Counter()
    for body, doc_id in rows:
        gone = np.zeros(len(body) + 1, int)
        for i in range(len(body) - 199):
            if seen[body[i : i + 200]] > 1:
                gone[i] += 1
                gone[i + 200] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        expected[doc_id, bytes(b for b, g in zip(body, gone) if not g), int(np.diff(gone.astype(int), prepend=0).clip(0).sum())] += 1
    found = repeats.without_repeats(docs, keep=["doc_id"]).collect()
    assert Counter((r.doc_id, bytes(r.kept), len(r.repeats)) for r in found) == expected
    assert repeats.without_repeats(nothing).count() == 0


def test_suffix_order_of_repetitive_text():
    rng = random.Random(4)
    for alphabet in ("ab", "abc \n"):
        part = "".join(rng.choices(alphabet, k=300))
        text = "".join(rng.choice([part[rng.randrange(60) :], "a" * 250, "ab" * 150]) for _ in range(12)).encode()
        starts = np.array(sorted(rng.sample(range(len(text) - 199), 900)))
        order = repeats.sort_suffixes(np.frombuffer(text, np.uint8), starts)
        follow = [text[i : i + 200] for i in order]
        assert follow == sorted(follow) and sorted(order) == starts.tolist()


def _only_spark_opens(path: str):
    raise OSError(path)


@pytest.mark.parametrize("listed", [web_archive.MAX_BROADCAST_DIGESTS, 0])
def test_archives_round_trip_in_chunks(spark, monkeypatch, listed):
    monkeypatch.setattr(web_archive, "MAX_BROADCAST_DIGESTS", listed)
    long = "<p>\r\n\r\nWARC/1.1\r\n" + "é\n" * 40_000
    pages = [(1, long), (2, "tiny"), (3, "tiny"), (4, long), (5, None), (6, ""), (7, "\r\n"), (8, long), (None, long)]
    folder = new_workspace(spark, "test_archives")
    table = spark.createDataFrame([(i, f"http://a/ {i}\r\nX: y", h) for i, h in pages], "page_id long, url string, html string")
    web_archive.write_archives(table, folder, "2024-01-31T00:00:00Z")
    chunks = web_archive.read_chunks(spark, folder, chunk_bytes=5000)
    found = {r.page_id: tuple(r)[1:] for r in web_archive.page_records(chunks).collect()}
    body = lambda h: (h or "").encode()
    assert found == {
        i: (len(body(h)), hashlib.sha1(body(h)).hexdigest(), *(("revisit", 8) if i in (1, 4) else ("response", None))) for i, h in pages
    }
    parts = chunks.where("record_id = '<urn:page:8>'").orderBy("chunk_no").collect()
    assert b"".join(bytes(p.chunk) for p in parts) == long.encode() and len(parts) > 20
    assert max(len(p.chunk) for p in parts) <= 5000
    assert [p.sha1 for p in parts][0] == hashlib.sha1(bytes(parts[0].chunk)).hexdigest()
    with monkeypatch.context() as patched:
        patched.setattr(web_archive, "_store", _only_spark_opens)
        by_line = web_archive.read_chunks(spark, folder, chunk_bytes=5000)
        assert Counter(map(tuple, by_line.collect())) == Counter(map(tuple, chunks.collect()))
    empty = new_workspace(spark, "test_archives")
    web_archive.write_archives(table.limit(0), empty, "2024-01-31T00:00:00Z")
    assert web_archive.read_chunks(spark, empty).count() == 0


def test_archived_payload_without_line_feeds_is_never_held_whole(spark, tmp_path):
    size, block = 600 << 20, b"x" * (1 << 20)
    head = "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: %d\r\n\r\n"
    with open(tmp_path / "a b.warc.gz", "wb") as file:  # one gzip member for each record, as crawlers write them
        with gzip.GzipFile(fileobj=file, mode="wb", compresslevel=1) as member:
            member.write((head % (1, size)).encode())
            for _ in range(size // len(block)):
                member.write(block)
            member.write(b"\r\n\r\n")
        with gzip.GzipFile(fileobj=file, mode="wb") as member:
            member.write((head % (2, 3)).encode() + b"end\r\n\r\n")
    chunks = web_archive.read_chunks(spark, str(tmp_path))
    found = chunks.groupBy("record_id").agg(F.count("*"), F.max(F.length("chunk")), F.max("payload_bytes"), F.max("last")).collect()
    assert {tuple(r) for r in found} == {("<urn:page:1>", 600, 1 << 20, size, True), ("<urn:page:2>", 1, 3, 3, True)}


def test_pipeline_stages_handle_odd_rows(spark, docs, nothing, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(1, "a question that no document answers at all")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    done = corpus_pipeline.run(spark, str(tmp_path))
    assert done.columns == [*docs.columns, "shard", "slot"] and done.count() > 20
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, str(tmp_path)).count() == 0


def test_folds_follow_the_checksum(spark):
    from martloom.llm.labelled import in_fold

    rows = spark.range(50).select("id", in_fold(F.col("id"), 5, 0)).collect()
    assert all(hit == (zlib.crc32(str(i).encode()) % 5 == 0) for i, hit in rows)
