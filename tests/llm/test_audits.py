"""Filter audit, secret scan and conversation repair against brute force on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import re
from itertools import permutations, product

import pyarrow as pa
import pytest

from quarry.llm import filter_audit, secret_scan, turn_repair
from tests.llm.conftest import prose

MESSAGES = "conv_id long, turn long, role string, text string, report int"


def test_every_order_of_filters(spark, odd_docs, no_docs):
    flags = filter_audit.failed_filters(odd_docs).collect()
    docs = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for row in flags:
        text = docs[row["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert row["A"] == (len(words) < 100) and row["B"] == (100 * len(set(words)) < 80 * len(words))
        assert row["C"] == (100 * len(re.findall("[A-Z]", text)) > 10 * len(text))
        assert row["D"] == bool(re.search(r"[#$%&*|]", text))
        assert row["E"] == any(other < row["doc_id"] and docs[other] == text for other in docs)

    # Every combination of failures, twice in one part and once in another.
    rows = [(part, *fails, n % 3 == 0, n % 5 == 0) for n, fails in enumerate(product([False, True], repeat=5))
            for part in ("x", "x", "")]
    table = spark.createDataFrame(rows, "part string, A boolean, B boolean, C boolean, D boolean, E boolean, "
                                        "good boolean, toxic boolean")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(table).collect()}
    want, by_filter = {}, {}
    for part in ("x", ""):
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                place = "ABCDE".index(name) + 1
                failing = [r for r in rows if r[0] == part and r[place]]
                removed = [r for r in left if r[place]]
                left = [r for r in left if not r[place]]
                by_filter[part, name] = by_filter.get((part, name), 0) + len(removed)
                want[part, "".join(order), step] = (
                    len(left), len(removed), len(failing) - len(removed), sum(sum(r[1:6]) == 1 for r in failing),
                    sum(r[6] for r in removed), sum(r[7] for r in removed), name)
    assert got == {key: (*row[:-1], by_filter[key[0], row[-1]]) for key, row in want.items()}
    assert filter_audit.audit(filter_audit.failed_filters(no_docs).selectExpr(
        "*", "false as good", "false as toxic")).count() == 0


def test_repeats_with_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a", None), (None, "a", ""), (1, "a", "en"), (1, "a", "en"), (2, "a", "en"),
                                  (3, None, "en"), (4, "", "en")], "doc_id long, text string, lang string")
    repeats = sorted((r["doc_id"] or 0, r["E"]) for r in filter_audit.failed_filters(docs).collect())
    assert repeats == [(0, False), (0, False), (1, False), (1, False), (2, True), (3, False), (4, True)]


def test_known_shapes_of_secrets(spark, no_docs):
    # Credentials made up for this test.
    key, digest = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [None, "", prose(1, 30), f"é😀 password = 'hunter2hunter2' {key} x", f"API_key:{digest}.", "secret:token:abcdefghij",
             "token=short", f"AKIA {digest}{digest[:8]} {key[:15]}", " ".join([f"passwd: {digest}"] * 600), "PASSWORD=" + "a" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(
        spark.createDataFrame([(None, key), (3, key)], "doc_id long, text string")).selectExpr("*", "1 as spans", "2 as base")
    found = {}
    for row in secret_scan.find_secrets(docs).collect():
        found.setdefault(row["doc_id"], []).append([tuple(s) for s in row["spans"] if s["kind"] < 3])
    for doc_id, text in enumerate(texts):
        text = text or ""
        want = [(m.start(), 0, m.end()) for m in re.finditer(secret_scan.ASSIGNED, text) if len(m[1]) >= 8]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert sorted(want) in found[doc_id]
    assert found[None] == [[(0, 1, 20)]] and len(found[3]) == 2
    assert secret_scan.find_secrets(no_docs).count() == 0


def test_random_strings_are_told_from_writing(spark):
    # Keys made up for this test, from a checksum.
    def key(i: int, n: int) -> str:
        raw = b"".join(hashlib.sha256(b"%d.%d" % (i, k)).digest() for k in range(n // 32 + 1))
        return "".join(secret_scan.SYMBOLS[b % 62] for b in raw)[:n]

    keys = [key(i, n) for i, n in enumerate([40] * 20 + [64] * 20 + [1500])]
    words = [prose(i, 9).replace(" ", "-") for i in range(40)] + [
        "a" * 60, "abcdefghijklmnopqrstuvwxyz0123456789", "ThisIsQuiteALongIdentifierInCamelCase", "20170807" * 5, "ab" * 30,
        "/usr/share/applications/archive/pages", "_" * 2000]
    docs = spark.createDataFrame([(i, f"see {t} now") for i, t in enumerate(keys + words)], "doc_id long, text string")
    found = {r["doc_id"] for r in secret_scan.find_secrets(docs).collect() if any(s["kind"] == 3 for s in r["spans"])}
    assert len(found & set(range(len(keys)))) >= 0.9 * len(keys) and len(keys) - 1 in found
    assert not found - set(range(len(keys)))


def cheapest(messages: list[turn_repair.Message]) -> tuple[int, str]:
    """Cost and audit by trying every edit sequence that could be cheapest."""
    best = (turn_repair.DELETE * len(messages), "D" * len(messages))
    stack = [(0, "", 0, "")]
    while stack:
        cost, audit, done, roles = stack.pop()
        if cost > best[0]:
            continue
        if done == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        stack += [(cost + 3, audit + "I", done, roles + r) for r in "ua"]
        if done < len(messages):
            role, _, fault = messages[done]
            stack.append((cost + 4, audit + "D", done + 1, roles))
            if fault in (turn_repair.SOUND, turn_repair.TRUNCATED):
                kept = cost + (3 if fault == turn_repair.TRUNCATED else 0)
                stack.append((kept, audit + "K", done + 1, roles + (role[:1] or "?")))
                stack += [(kept + 3, audit + "R", done + 1, roles + r) for r in "ua"]
    return best


@pytest.mark.parametrize("block", [1, 2, 1024])
def test_cheapest_repair(monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    # Chat turns made up for this test: every short sequence of roles and faults.
    cases = [[turn_repair.Message(role, f"{i}.", fault) for i, (role, fault) in enumerate(case)]
             for n in range(1, 4) for case in product(product(["system", "user", "assistant", ""], [0, 1, 3]), repeat=n)]
    columns = zip(*((i, t, *m) for i, case in enumerate(cases) for t, m in enumerate(case)))
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["conv_id", "turn", "role", "text", "fault"])
    rows = [r for out in turn_repair._repair([batch.slice(0, 100), batch.slice(100)]) for r in out.to_pylist()]
    reports = [(r["report"]["cost"], r["report"]["audit"]) for r in rows if r["report"]]
    assert reports == [cheapest(case) for case in cases]
    roles = {}
    for r in rows:
        roles[r["conv_id"]] = roles.get(r["conv_id"], "") + (r["role"] or "")[:1]
    assert all(re.fullmatch("(s?(ua)+)?", "".join(r)) for r in roles.values())


def test_repaired_conversations(spark):
    # Chat turns made up for this test.
    rows = [(1, 0, "user", "Hi there.", 0), (1, 1, "assistant", "Hello!", 0), (1, 1, "assistant", "Hello!", 0),
            (1, 4, "user", "Bye", 0), (2, None, None, None, 0), (2, 3, "user", " \n", 0), (None, 5, "user", "Who?", 0),
            (3, 0, "system", "Be kind.", 0), (3, 1, "user", "x" * 100_000 + ".", 0), (3, 2, "assistant", "Yes.", 0)]
    table = spark.createDataFrame(rows, MESSAGES)
    reports = {r["conv_id"]: r for r in turn_repair.repair_reports(table).collect()}
    checksum = hashlib.sha256(b"user:Hi there.\nassistant:Hello!").hexdigest()
    assert tuple(reports[1]) == (1, 2, 0, 1, 1, 1, 8, "KKDD", checksum)
    assert tuple(reports[2])[:8] == (2, 0, 2, 0, 0, 1, 8, "DD")
    assert (reports[None]["cost"], reports[None]["audit"]) == (3, "KI")
    assert (reports[3]["cost"], reports[3]["audit"]) == (0, "KKK")
    assert turn_repair.repair_reports(table.limit(0)).count() == 0
