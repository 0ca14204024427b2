"""Text operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import (
    byte_dedup,
    chat,
    decontamination,
    exact_dedup,
    near_dedup,
    sharding,
    substring_dedup,
    wordhash,
)

SCHEMA = "doc_id long, text string, lang string, source string, score int, row string"


def make_docs(spark, texts, ids=None):
    """Documents with extra columns whose names operators use themselves; some values are null."""
    ids = ids or range(len(texts))
    rows = [(i, t, None if n % 3 else "en", "s", n, "x") for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    words = lambda n: " ".join(r.choice("ab cd ef gh ij kl mn op Qr sté".split()) + str(r.randrange(9)) for _ in range(n))
    base = [words(n) for n in (1, 3, 12, 60, 200)]
    near = base[4].split(" ")
    near[7] = "changed"
    return [*base, base[3], base[3].replace(" ", "\n ", 2), " ".join(near), None, "", " \t", "a " * 90, "a " * 90,
            words(30) + " " + base[3], base[2][:40], words(3000)]


def by_id(rows):
    return {r["doc_id"]: r for r in rows.collect()}


def test_exact_duplicates_stay_once(spark, texts):
    found = by_id(exact_dedup.exact_duplicates(spark, make_docs(spark, texts), files_per_batch=1))
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    for content, members in groups.items():
        for _, i in members:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (min(members)[1], len(members), i == min(members)[1])
            assert r["digest"] == hashlib.sha256(content.encode()).hexdigest()


def test_texts_that_share_a_digest_are_told_apart(spark):
    weak = lambda content: F.length(content).cast("string")
    rows = by_id(exact_dedup.exact_duplicates(spark, make_docs(spark, ["ab", "cd", "a b", "xyz"]), digest=weak))
    assert {i: (r["keep_id"], r["group_size"]) for i, r in rows.items()} == {0: (2, 2), 1: (1, 1), 2: (2, 2), 3: (3, 1)}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda content: F.length(content).cast("string")])
def test_later_arrivals_join_the_groups_of_earlier_ones(spark, tmp_path, digest):
    first, second = make_docs(spark, ["a b", "x"], [1, 2]), make_docs(spark, ["a b", "a b", "y"], [1, 3, 4])
    folder = str(tmp_path / "state")
    exact_dedup.exact_duplicates(spark, first, digest, folder=folder)
    rows = exact_dedup.exact_duplicates(spark, second, digest, folder=folder, earlier=first).collect()
    found = sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows)
    assert found == [(1, 1, 3, False), (1, 1, 3, True), (2, 2, 1, True), (3, 1, 3, False), (4, 4, 1, True)]


def test_near_duplicates_equal_all_pairs(spark, texts):
    def shingles(t):
        w = (t or "").encode().lower().split()
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    name = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    name[a] = name[b] = min(name[a], name[b])
    found = by_id(near_dedup.near_duplicates(spark, make_docs(spark, texts)))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {
        i: (len(sets[i]), name[i]) for i in range(len(texts))}


@pytest.mark.parametrize("limits", [{}, {"most_in_group": 2}])
def test_repeated_word_passages(spark, texts, limits):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = set()
        for k in range(len(w) - 19):
            gone |= set(range(k, k + 20)) if tuple(w[k:k + 20]) in seen else set()
            seen.add(tuple(w[k:k + 20]))
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = by_id(substring_dedup.drop_repeated_words(spark, make_docs(spark, texts), **limits))
    assert {i: (r["n_words"], r["n_removed"], r["kept"]) for i, r in found.items()} == want


@pytest.mark.parametrize("length,limits", [(100, {}), (100, {"most_in_group": 2}), (400, {})])
def test_repeated_byte_strings(spark, texts, length, limits):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    found = by_id(byte_dedup.drop_repeated_bytes(spark, make_docs(spark, texts), length=length, **limits))
    assert length == 100 or any(r["n_removed"] for r in found.values())
    for i, d in enumerate(data):
        gone = set()
        for k in range(len(d) - length + 1):
            gone |= set(range(k, k + length)) if count[d[k:k + length]] > 1 else set()
        assert (found[i]["n_bytes"], found[i]["n_removed"]) == (len(d), len(gone))
        assert found[i]["n_spans"] == sum(k - 1 not in gone for k in gone)
        assert bytes(found[i]["kept"]) == bytes(b for k, b in enumerate(d) if k not in gone)


def test_benchmark_passages_and_near_matches(spark):
    items = spark.createDataFrame([(7, "One two three four"), (8, "solo"), (9, None), (7, "One two three four")],
                                  "item_id long, text string")
    docs = make_docs(spark, ["x ONE, two-three four y", "one two three and four", None, "Solo solo", "none", ""])
    found = by_id(decontamination.benchmark_matches(spark, docs, items, length=4))
    assert [(found[i]["n_words"], found[i]["n_hit"], found[i]["item_ids"]) for i in range(6)] == [
        (6, 4, ["7"]), (5, 0, []), (0, 0, []), (2, 2, ["8"]), (1, 0, []), (0, 0, [])]
    assert found[1]["near_ids"] == ["7"]


def test_only_maximal_conversations_are_rendered(spark):
    # conversations made up for the test
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", None), (3, 0, "user", "hi"), (3, 1, "bot", None),
             (3, 1, "bot", None), (4, 0, "user", "bye"), (None, None, None, "hm")]
    rows = by_conv = chat.render_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), "<", ">").collect()
    by_conv = {r["conv_id"]: (r["n_turns"], r["n_copies"], r["text"]) for r in rows}
    assert by_conv == {2: (2, 2, "<user\nhi>\n<bot\n>\n"), 4: (1, 1, "<user\nbye>\n"), None: (1, 1, "<\nhm>\n")}


def test_shards_have_near_equal_bytes_and_gapless_slots(spark, texts):
    docs = make_docs(spark, ["x" * (n % 50) for n in range(400)])
    rows = sharding.shard_documents(spark, docs, shards=7, rows_per_bucket=10).collect()
    size, slots = Counter(), {}
    for r in rows:
        size[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == 400 and len(size) == 7 and max(size.values()) - min(size.values()) <= 3 * 66
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_tables_give_no_rows(spark):
    docs = make_docs(spark, ["a"]).filter("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    for rows in (exact_dedup.exact_duplicates(spark, docs), near_dedup.near_duplicates(spark, docs),
                 substring_dedup.drop_repeated_words(spark, docs), byte_dedup.drop_repeated_bytes(spark, docs),
                 decontamination.benchmark_matches(spark, docs, items), sharding.shard_documents(spark, docs)):
        assert rows.count() == 0


def test_near_copies_whose_parity_bits_differ_in_width_are_linked(spark):
    words = [f"w{i}" for i in range(136)]
    docs = make_docs(spark, [" ".join(words[:132]), " ".join(words), " ".join(words[40:])])
    assert [r["component_id"] for r in near_dedup.near_duplicates(spark, docs).orderBy("doc_id").collect()] == [0, 0, 2]


def test_free_memory_goes_back_to_the_system_after_a_task():
    resident = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 2 ** 20
    held = []

    def work(batches):
        arrays = [np.ones(12_000) for _ in range(2_000)]  # 183 MB in pieces too small to be mapped one by one
        held.append(arrays[-1])  # keeps the C library from shrinking the heap by itself
        del arrays
        held.append(resident())
        yield from batches

    assert list(wordhash.giving_back(work)(iter([1, 2]))) == [1, 2]
    assert resident() < held[1] - 150
