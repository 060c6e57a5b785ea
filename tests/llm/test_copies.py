import re

import numpy as np
import pyarrow as pa

from scrubline.llm import multiset_fingerprint, repeated_bytes, sentence_spans, shingle_join
from scrubline.llm.components import connected_components
from tests.llm.conftest import passage, sentence

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_groups(rows, size, percent):
    sets = [shingles(row.text, size) for row in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                group = [group[j] if g == group[i] else g for g in group]
    names = {g: min((r.doc_id for r, h in zip(rows, group, strict=True) if h == g and r.doc_id is not None), default=None) for g in group}
    return {row.doc_id: (len(x), names[g]) for row, x, g in zip(rows, sets, group, strict=True)}


def test_similar_groups_equal_brute_force(documents, empty):
    rows = documents.collect()
    for size, percent in ((4, 85), (5, 80), (2, 50)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(documents, size, percent).collect()}
        assert found == brute_groups(rows, size, percent)
    assert shingle_join.similar_groups(empty).count() == 0


def test_a_large_cluster_is_searched_in_blocks(spark, monkeypatch):
    words = passage(1, 12).split()
    texts = [" ".join([*words[:k], f"edit{k}", *words[k + 1 :]]) for k in range(0, 140, 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(shingle_join, "BLOCK", 1_000)
    monkeypatch.setattr(shingle_join, "COMPARED", 10)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(docs, 4, 90).collect()}
    assert found == brute_groups(docs.collect(), 4, 90)


def test_long_texts_with_a_common_passage_are_not_searched_together(spark, monkeypatch):
    words = np.random.default_rng(5).integers(0, 50_000, (60, 1200)).astype(str)
    words[:, 100:200] = words[0, 100:200]
    texts = [" ".join(row) for row in words] + [" ".join([*words[7][:-1], "edited"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    searched, links = [], shingle_join._links
    monkeypatch.setattr(shingle_join, "BLOCK", 10_000)
    monkeypatch.setattr(shingle_join, "_links", lambda *args: searched.append(args[-1].count()) or links(*args))
    found = {r.doc_id: r.component_id for r in shingle_join.similar_groups(docs).collect()}
    assert found == {**{k: k for k in range(60)}, 60: 7}
    assert searched == [2]


def test_links_grow_with_the_copies_and_not_with_their_pairs(spark, monkeypatch):
    words, meetings = passage(1, 12).split(), []
    texts = [" ".join([*words[:k], f"edit{n}", *words[k + 1 :]]) for n in range(3000) for k in (n % 140,)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    components = shingle_join.connected_components
    monkeypatch.setattr(shingle_join, "connected_components", lambda edges: meetings.append(edges.count()) or components(edges))
    assert {r.component_id for r in shingle_join.similar_groups(docs).collect()} == {0}
    assert max(meetings) < 20 * len(texts)


def test_search_finds_links_at_the_exact_threshold(monkeypatch):
    monkeypatch.setattr(shingle_join, "MERGED", 7)
    base = np.arange(100, dtype=np.uint64)
    sets = [base[:85], base, base[:84], np.arange(500, 520, dtype=np.uint64)]
    assert {frozenset(x) for x in shingle_join.search(sets[:2], 85)} == {frozenset((0, 1))}
    assert shingle_join.search([sets[1], sets[2]], 85) == []
    assert len(shingle_join.search(sets, 85)) == 2


def test_connected_components(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (90, 99), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(41)}, 80: 80, 90: 80, 99: 80}
    assert connected_components(edges.limit(0)).count() == 0


def test_repeated_bytes_equal_brute_force(documents, empty):
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    found = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(documents).collect()}
    assert len(found) == len(rows)
    seen = set()
    for row in rows:
        data = (row.text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(windows)
        got = found[row.doc_id]
        assert bytes(got.kept) == bytes(c for c, g in zip(data, gone, strict=True) if not g)
        assert (got.n_bytes, got.n_removed, got.n_spans) == (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))))
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_periodic_texts_and_equal_ids(spark):
    rows = [(1, "ab" * 200), (2, "ab" * 40 + "end of it"), (2, "ab" * 40 + "end of it"), (3, "ba" * 25), (4, "ab" * 24)]
    found = repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found) == [(1, "ab" * 200), (2, "end of it"), (2, "end of it"), (3, ""), (4, "ab" * 24)]


def test_passages_are_cut_from_later_documents_only(documents, empty):
    rows = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(documents).collect()}
    before = {r.doc_id: r.text for r in documents.collect()}
    assert len(rows) == len(before) and all(r.place == "x" for r in rows.values())
    copies = [i for i, text in before.items() if text == passage(3)]
    assert rows[min(copies)].text == passage(3) and rows[max(copies)].text == ""
    shared = sorted(i for i, text in before.items() if text and passage(50) in text)
    # The first of these also starts with a copy of an earlier text.
    assert rows[shared[0]].text.strip() == passage(50)
    assert rows[shared[1]].text.split() == f"{passage(60)} {passage(61)}".split()
    for i, text in before.items():
        assert rows[i]._removed or rows[i].text == text
    assert sentence_spans.remove_repeated_spans(empty).count() == 0


def test_a_text_that_repeats_itself_keeps_one_run(spark):
    text = " ".join([sentence(1), sentence(2), sentence(3)] * 4)
    row = sentence_spans.remove_repeated_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.text.split() == text.split()[:36] and row._removed == 9


def test_a_passage_is_found_in_the_middle_of_a_sentence(spark):
    # Invented words without full stops, behind beginnings of different lengths.
    words = lambda seed, n: sentence(seed, n).lower().rstrip(".").split()
    shared = words(500, 300)
    texts = [" ".join([*words(600 + k, 5 + k), *shared, *words(700 + k, 9)]) for k in range(8)]
    rows = sentence_spans.remove_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        if row.doc_id == 0:
            assert row.text == texts[0]
        else:
            # At either end, what shares a part with other words stays.
            assert len(row.text.split()) <= 14 + row.doc_id + 2 * sentence_spans.PART_WORDS


def test_passages_of_short_lines_and_without_spaces_are_found(spark):
    lines = "\n".join(sentence(800 + k, 3) for k in range(30))
    # Invented strings of Chinese characters, with and without full stops.
    signs = lambda seed, n: "".join(chr(0x4E00 + (seed * 7919 + k * k * 31 + k * 977) % 5000) for k in range(n))
    plain, stopped = signs(1, 200), "。".join(signs(k, 9) for k in range(2, 22)) + "。"
    for shared, left in ((lines, 0), (plain, 24), (stopped, 24)):
        own = [sentence(900), signs(50, 5)], [sentence(901), signs(60, 8)]
        texts = [f"{a}\n{b}{shared}" if left else f"{a}\n{shared}" for a, b in own]
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        first, second = sentence_spans.remove_repeated_spans(rows).orderBy("doc_id").collect()
        assert first.text == texts[0]
        assert second.text.startswith(sentence(901)) and len(second.text) <= len(sentence(901)) + 9 + left


def test_fingerprints_add_up():
    of = lambda *texts: multiset_fingerprint.fingerprints(pa.array(texts, pa.string()))
    one, two, both, turned = of(passage(1) + "\n", passage(2) + "\n", f"{passage(1)}\n{passage(2)}\n", f"{passage(2)}\n{passage(1)}\n")
    assert (one + two == both).all() and (both == turned).all() and (both - two == one).all()
    none, empty, blank = of(None, "", " \n")
    assert not none.any() and not empty.any() and blank.any()
    assert len({x.tobytes() for x in of(*(passage(k) for k in range(50)), "a b", "a  b", "A b", " ", "  ")}) == 55


def test_fingerprint_likeness(spark):
    base = passage(1, 30)
    docs = spark.createDataFrame([(base, base), (base, passage(1, 20) + " " + passage(8, 10)), (base, passage(7, 30)), (None, "")], "a string, b string")
    prints = docs.select(multiset_fingerprint.fingerprint(docs.a).alias("a"), multiset_fingerprint.fingerprint(docs.b).alias("b"))
    same, near, far, none = (r[0] for r in prints.select(multiset_fingerprint.fingerprint_likeness(prints.a, prints.b)).collect())
    assert same == none == 1 and 0.45 < near < 0.85 and far < 0.3
