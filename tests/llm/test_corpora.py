"""Operators that relate rows to each other, against brute-force versions. All rows are made up for the tests."""

import base64
import gzip
import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skumap.llm import exact_copies, line_frequency, passages, shingle_join, warc
from skumap.llm.components import connected_components

RNG = np.random.default_rng(11)
VOCABULARY = [f"w{i}" for i in range(3000)]


def prose(n):
    return list(RNG.choice(VOCABULARY, n))


def edited(words, edits):
    words = list(words)
    for i in RNG.choice(len(words), edits, replace=False):
        words[i] = f"e{RNG.integers(1 << 40)}"
    return words


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, n int").repartition(3)


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 51), (60, 60), (None, 3), (51, 50)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}


def test_filters_do_not_compute_passages_twice(spark):
    rows = spark.createDataFrame([("a", [1], [1], [(0, 0)])], "text string, own array<int>, other array<int>, matches array<struct<at:int,other_at:int>>")
    for computed, filled in ((passages._signatures("text", 46, 80), "found.signatures"), (passages._stretches(46, 80), "found")):
        plan = rows.select("text", computed.alias("found")).where(F.size(filled) > 0)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("size,similarity", [(3, 90), (5, 80)])
def test_similar_texts_equal_brute_force(spark, size, similarity):
    base, texts = prose(150), [None, "", " ", "a", "A", "a b", "a b", "b a"]
    texts += [" ".join(edited(base, k)) for k in RNG.integers(0, 9, 60)]
    for n in (8, 14, 21, 40, 90):
        own = prose(n)
        texts += [" ".join(own), " ".join(own[1:]), " ".join(own[:-2]), " ".join(edited(own, 1)), " ".join(own) + " end"]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similarity * len(a | b):
                x, y = top(i), top(j)
                root[max(x, y)] = min(x, y)
    got = shingle_join.similar_texts(table(spark, texts), words=size, similarity=similarity).collect()
    assert sorted(tuple(r) for r in got) == [(i, len(s), top(i)) for i, s in enumerate(sets)]


def test_an_empty_table_has_no_similar_texts(spark):
    assert shingle_join.similar_texts(table(spark, [""]).limit(0)).count() == 0


def test_quotient_filters_merge_without_loss():
    values = RNG.integers(0, 1 << 63, 500, dtype=np.uint64)
    parts = [RNG.choice(values, 900) for _ in range(4)]
    merged = exact_copies.CountingQuotientFilter.merge([exact_copies.CountingQuotientFilter.build(p) for p in [*parts, parts[0][:0]]])
    merged = exact_copies.CountingQuotientFilter.from_bytes(merged.to_bytes())
    expected = np.unique(np.concatenate(parts), return_counts=True)
    assert (merged.fingerprints() == expected[0]).all() and (merged.counts == expected[1]).all()


def test_exact_copies(spark):
    texts = [None, "", "a", "A", "a", "a ", "long " * 9000, "long " * 9000, *["hot"] * 500]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    got = {r.doc_id: r for r in exact_copies.exact_copies(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        own = groups[t or ""]
        assert tuple(got[i]) == (i, max(own), len(own), i == max(own), hashlib.sha256((t or "").encode()).hexdigest())
    assert exact_copies.exact_copies(table(spark, texts).limit(0)).count() == 0


def test_frequent_lines(spark):
    rows = [(i, f"own {i}\nmenu\n\nsome {i % 12}", "a" if i % 3 else None, "c") for i in range(60)]
    rows += [(99, None, "a", "c"), (100, "menu", "b", "c"), (101, "menu", "a", "c"), *[(200 + i, "copied\nwhole", "d", "c") for i in range(20)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lines string")
    got = {r.doc_id: r for r in line_frequency.drop_frequent_lines(docs, ratio=0.3, dropped="gone").collect()}
    assert len(got) == len(rows)
    for i, text, _, _ in rows[:60]:
        assert got[i].text == text.replace("menu\n", "") and got[i].gone == 1
    assert got[99].text is None and got[100].text == "menu" and got[101].text == "" and got[200].text == "copied\nwhole"


def test_frequent_lines_equal_brute_force(spark):
    lines = [f"line {i}" for i in range(12)]
    rows = [(i, None if i == 7 else "\n".join(RNG.choice(lines, RNG.integers(0, 9))), f"s{i % 4}", "x") for i in range(120)]
    rows += [(200 + i, "menu\n" * 9 + f"own {i}", "s9", "x") for i in range(30)]  # mostly boilerplate
    pages = defaultdict(set)
    for _, text, site, _ in rows:
        pages[site].add(text)
    expected = {}
    for i, text, site, _ in rows:
        share = lambda line: sum(line in (t or "").split("\n") for t in pages[site]) / len(pages[site])
        expected[i] = text and "\n".join(line for line in text.split("\n") if not line or share(line) <= 0.4)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, site string")
    assert {r.doc_id: r.text for r in line_frequency.drop_frequent_lines(docs).collect()} == expected


def test_near_copies_keep_their_text(spark):
    copied = [prose(12) for _ in range(20)]
    texts = ["\n".join(" ".join(w) for w in [["menu"], *copied[:i % 20], edited(copied[i % 20], 1), *copied[i % 20 + 1 :]]) for i in range(100)]
    texts += ["\n".join(["menu", *(" ".join(prose(12)) for _ in range(20))]) for _ in range(200)]
    got = {r.doc_id: r.text for r in line_frequency.drop_frequent_lines(table(spark, texts)).collect()}
    assert got == {i: t.removeprefix("menu\n") for i, t in enumerate(texts)}


def test_pages_survive_the_archives(spark, tmp_path):
    html = ["<p>é</p>", "<p>é</p>", "", None, "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\nx", "b" * 90_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://x.example/\r\n{i}" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    got = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, path).collect()}
    for i, h in enumerate(html):
        body = (h or "").encode()
        kept = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if kept == i else ("revisit", f"<urn:page:{kept}>"))
        assert kept != i or bytes(got[i].payload) == body


@pytest.mark.parametrize("packed", [False, True])
def test_records_behind_damage_are_recovered(packed):
    def record(body):
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        out = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"
        return gzip.compress(out) if packed else out

    parts = [record(b"body %d " % i * 40) for i in range(5)]
    # Deliberately damaged: one record has bytes overwritten, the last is cut short.
    parts[1] = parts[1][:-60] + b"?" * 20 + parts[1][-40:]
    rows = list(warc.salvage(b"".join(parts)[:-9]))
    assert [bytes(r["payload"][:6]) for r in rows if "payload" in r] == [b"body 0", b"body 2", b"body 3"]
    edges = np.cumsum([0, *map(len, parts)])
    assert [(r["start"], r["end"]) for r in rows if "gap" in r] == [(edges[1], edges[2]), (edges[4], edges[5] - 9)]
    assert list(warc.salvage(b"")) == [] and [r["end"] for r in warc.salvage(b"noise")] == [5]


def test_digests_of_any_algorithm_are_accepted():
    body = b"made up"
    known = {name: hashlib.new(name, body) for name in ("md5", "sha1", "sha256")}
    digests = [f"{n}:{d.hexdigest()}" for n, d in known.items()] + [f"{n}:{base64.b32encode(d.digest()).decode()}" for n, d in known.items()] + ["own:123"]
    record = "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Payload-Digest: {}\r\nContent-Length: 7\r\n\r\nmade up\r\n\r\n"
    assert [r.get("gap") for r in warc.salvage("".join(map(record.format, digests)).encode())] == [None] * 7
    assert [r["gap"] for r in warc.salvage(record.format("md5:" + "0" * 32).encode())] == ["payload differs from its digest"]


def test_members_of_several_records_are_read_whole():
    def record(body):
        return f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"

    bodies = [RNG.bytes(40_000) for _ in range(6)]
    # Deliberately damaged: the first record of the second member has a wrong length, and the last member is cut short.
    broken = record(bodies[2]).replace(b"Length: 4", b"Length: 5")
    parts = [gzip.compress(record(bodies[0]) + record(bodies[1])), gzip.compress(broken + record(bodies[3]) + b"rest"), gzip.compress(record(bodies[4]) + record(bodies[5]))[:-9000]]
    rows = list(warc.salvage(b"".join(parts)))
    assert [r["payload"] for r in rows if "payload" in r] == [bodies[i] for i in (0, 1, 3, 4)]
    edges = np.cumsum([0, *map(len, parts)]).tolist()
    assert [(r["start"], r["end"]) for r in rows if "gap" in r] == [(edges[1], edges[2])] * 2 + [(edges[2], edges[3])]


def test_common_passages(spark):
    passage = prose(60)
    texts = [" ".join(prose(100) + list(p) + prose(80)) for p in (passage, passage, edited(passage, 1), [], [], prose(60))]
    texts += [None, "", "short", "short", *[" ".join(prose(0) + texts[3].split())] * 2, *[" ".join(prose(30) + passage) for _ in range(30)]]
    got = {r.doc_id: r for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert set(got) == {0, 1, 2, 3, 10, 11, *range(12, 42)}
    assert {got[i].component_id for i in (0, 1, 2, *range(12, 42))} == {0} and {got[i].component_id for i in (3, 10, 11)} == {3}
    assert any(s.start <= 100 and s.end >= 160 for s in got[0].passages)
    assert passages.repeated_passages(table(spark, texts).limit(0)).count() == 0


def test_passages_that_begin_alike_are_told_apart(spark):
    start = prose(35)
    passage = [start + prose(25) for _ in range(25)]
    texts = [" ".join(prose(60) + passage[i // 2] + prose(60)) for i in range(50)]
    got = {r.doc_id: r.component_id for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert got == {i: i // 2 * 2 for i in range(50)}


def test_short_near_repeats_are_all_found(spark):
    texts = []
    for i in range(120):
        passage = prose(50)
        other = passage[: 5 + i % 40] + ["edit"] + passage[6 + i % 40 :]
        texts += [" ".join(prose(30 + i % 7) + p + prose(40)) for p in (passage, other)]
    got = {r.doc_id: r.component_id for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert got == {i: i // 2 * 2 for i in range(240)}


def test_near_repeats_in_a_list_of_passages_that_begin_alike(spark):
    start, texts = prose(30), []
    for _ in range(20):
        passage = start + prose(30)
        other = passage[:33] + ["edit"] + passage[34:]
        texts += [" ".join(prose(60) + p + prose(60)) for p in (passage, other)]
    got = {r.doc_id: r.component_id for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert got == {i: i // 2 * 2 for i in range(40)}


def test_groups_are_linked_by_a_passage_beside_others(spark):
    start, texts = prose(20), []
    link = start + prose(40)
    for _ in range(12):
        own = prose(60)
        texts += [" ".join(prose(40) + own + prose(40) + link), " ".join(prose(30) + own + prose(30))]
    texts += [" ".join(prose(50) + start + prose(50)) for _ in range(20)]
    got = {r.doc_id: r.component_id for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert got == {i: 0 for i in range(24)}


def test_every_occurrence_of_a_passage_is_found(spark):
    passage = prose(60)
    texts = [" ".join(prose(40) + passage[20:45] + prose(40) + passage + prose(70) + passage + prose(20)), " ".join(prose(30) + passage + prose(30))]
    got = {r.doc_id: [tuple(p) for p in r.passages] for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert got == {0: [(105, 165), (235, 295)], 1: [(30, 90)]}
