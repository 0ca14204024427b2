"""Conversation repair, whitening and web address rules against plain versions, on made-up rows."""

import hashlib
import heapq
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import conversation_repair, url_filter, whitening

FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
SPACE = " \t\n\x0b\x0c\r"


def faults_of(turns):
    seen, found = set(), []
    for _, role, text in turns:
        end = (text or "").rstrip(SPACE)
        found.append("blank" if not end else "duplicate" if (role, text) in seen else
                     None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest_repair(turns):
    """Cost, edits and lines of the best repair, by a search over all edit sequences in order of cost."""
    faults, queue, done = faults_of(turns), [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, lines = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, edits, "\n".join(lines)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i < len(turns):
            heapq.heappush(queue, (cost + 2, edits + "D", i + 1, last, lines))
        for before, now in FOLLOWS:
            if before != last:
                continue
            name = {"u": "user", "a": "assistant"}.get(now)
            if name:
                heapq.heappush(queue, (cost + 5, edits + "I", i, now, (*lines, name + ":")))
            if i == len(turns) or faults[i] in ("blank", "duplicate"):
                continue
            _, role, text = turns[i]
            extra = 5 * (faults[i] == "truncated")
            if (role or "")[:1] == now:
                heapq.heappush(queue, (cost + extra, edits + "K", i + 1, now, (*lines, f"{role}:{text}")))
            if name:
                heapq.heappush(queue, (cost + extra + 1, edits + "R", i + 1, now, (*lines, f"{name}:{text}")))


@pytest.mark.parametrize("block, fan_in", [(256, 64), (4, 2)])
def test_repair_is_the_cheapest(spark, monkeypatch, block, fan_in):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    monkeypatch.setattr(conversation_repair, "FAN_IN", fan_in)
    r = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Well?\n", "cut", "", " \t", None, "\u2028"]
    rows = [(c, r.choice([None, *range(3 * n)]), r.choice(roles), r.choice(texts) if r.random() < 0.4 else f"{t}.")
            for c, n in enumerate([1, 1, 2, 3, 5, 8, 13, 60]) for t in range(n)]
    rows += [(None, 1, "user", "a."), (None, 3, "assistant", "b."), (7, 2, "user", "a."), (7, 2, "user", "a.")]
    repair = conversation_repair.repair_conversations(
        spark, spark.createDataFrame([(*row, 0, 0) for row in rows],
                                     "conv_id long, turn long, role string, text string, at int, start int"))
    report = {x["conv_id"]: x for x in repair.report.collect()}
    digests = dict(tuple(x) for x in conversation_repair.digest_conversations(repair.turns).collect())
    assert set(report) == {row[0] for row in rows}
    for conv_id, found in report.items():
        first = lambda v: (v is not None, v if v is not None else "")
        turns = sorted((row[1:] for row in rows if row[0] == conv_id),
                       key=lambda t: ((t[0] is not None, t[0] or 0), first(t[1]), first(t[2])))
        cost, edits, text = cheapest_repair(turns)
        assert (found["cost"], found["audit"]) == (cost, edits)
        assert digests.get(conv_id, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()
        faults = faults_of(turns)
        assert [found[name] for name in ("blank", "duplicate", "truncated")] == [
            faults.count(name) for name in ("blank", "duplicate", "truncated")]
        assert found["illegal"] == sum((a[1] or "-")[:1] + (b[1] or "-")[:1] not in ("su", "ua", "au")
                                       for a, b in zip(turns, turns[1:]))
        numbers = {t[0] for t in turns} - {None}
        assert found["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    repair = conversation_repair.repair_conversations(spark, turns)
    assert repair.report.count() == 0 and conversation_repair.digest_conversations(repair.turns).count() == 0


@pytest.mark.parametrize("n, d, rank", [(400, 40, 40), (60, 7, 3), (5, 20, 4), (3, 1, 1), (1, 4, 0)])
def test_whitened_vectors_are_uncorrelated(spark, n, d, rank):
    r = np.random.default_rng(n)
    x = 1e6 + np.floor(100 * r.standard_normal((n, min(d, rank or 1))) @ r.standard_normal((min(d, rank or 1), d)))
    if rank == 3:
        x = 1e6 + np.round(x[:, :3] - 1e6) @ np.eye(3, 7)
    rows = [(i, v, "kept") for i, v in enumerate(x.tolist())]
    odd = [(-1, None, ""), (-2, [None] * d, ""), (-3, [float("nan")] * d, ""), (-4, [float("inf")] * d, "")]
    table = spark.createDataFrame(rows + odd, "id int, v array<double>, components string").repartition(3)
    model = whitening.fit_whitening(table, "v", most=12)
    k = min(12, rank)
    assert model.moments.count == n and [int(s) for s in model.moments.sums()] == [int(s) for s in x.sum(axis=0)]
    covariance = np.cov(x.T, bias=True).reshape(d, d)
    assert np.allclose(model.variances, np.linalg.eigvalsh(covariance)[::-1][:k], rtol=1e-9)
    whitened = whitening.whiten(table, "v", model)
    assert whitened.columns == ["id", "v", "components", "whitened"]
    found = np.array([row["whitened"] for row in whitened.orderBy("id").collect()]).reshape(n, k)
    wanted = (x - x.mean(axis=0)) @ model.components.T / np.sqrt(model.variances)
    assert np.allclose(found, wanted, atol=1e-7)
    assert whitening.identity_error(whitened) < 1e-9


def test_equal_eigenvalues_and_no_vectors(spark):
    corners = spark.createDataFrame([([float(i == j) for j in range(6)],) for i in range(6)] * 2, "v array<double>")
    model = whitening.fit_whitening(corners, "v")
    assert len(model.variances) == 5 and np.allclose(model.components @ model.components.T, np.eye(5), atol=1e-12)
    assert whitening.identity_error(whitening.whiten(corners, "v", model)) < 1e-12
    none = corners.filter("v IS NULL")
    assert whitening.whiten(none, "v", whitening.fit_whitening(none, "v")).count() == 0
    with pytest.raises(ValueError):
        whitening.fit_whitening(corners.union(spark.sql("SELECT array(1D)")), "v")


RULES = [("allow", "com/"), ("block", "bad.com/en/"), ("allow", "www.bad.com/en/"), ("block", "net/es/"),
         ("block", "net/es/a"), ("allow", "net/es/ab/c"), ("block", "Org"), ("allow", "org"), ("allow", "a.org/x")]


def judge_plainly(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min(i for i in (*[rest.find(c) for c in "/?#" if c in rest], len(rest)))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fitting = []
    for verdict, rule in RULES:
        name, slash, start = rule.lower().partition("/")
        if ("." + host).endswith("." + name) and path.startswith(slash + start):
            fitting.append((name.count("."), len(slash + start), verdict == "block", rule, verdict))
    return (host, path, *(max(fitting)[3:] if fitting else (None, "allow")))


def test_longest_rule_decides(spark):
    urls = [None, "", "bad.com/en/", "http://com", "http://COM/", "x://bad.com/en/1?q#f", "x://bad.com/en", "x://://y",
            "x://WWW.bad.com/en/", "x://a.www.bad.com/en/://", "x://notbad.com/en/", "x://q.net/es/abc", "x://net/es/ab/cd",
            "x://net/es/ab/", "x://net/ES/", "x://org", "x://b.a.org/x/y", "x://a.org?x", "x://a\n.org/x\ny#/", "x://.com/"]
    table = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "id int, url string, rule string")
    judged = table.select("id", url_filter.judge_url(spark, F.col("url"), RULES).alias("j")).select("id", "j.*")
    assert {r["id"]: tuple(r)[1:] for r in judged.collect()} == {i: judge_plainly(u) for i, u in enumerate(urls)}
    assert table.limit(0).select(url_filter.judge_url(spark, F.col("url"), RULES)).count() == 0
    with pytest.raises(ValueError):
        url_filter.build_trie([("deny", "com")])
