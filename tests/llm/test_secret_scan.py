"""Secret scans against plain regular expressions. All credentials here are made up for the test."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bailwatch.llm import automaton, secret_scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
PIECES = ["password", "Passwd", "SECRET", "token", "api_key", "apikey", "toke", "pass", "=", ":", " ", " ", "\n", "'", '"', "é", "中",
          "AKIA", "AKI", "ABCDEF012345", "0123456789abcdef", "deadbeef", "f", "9", "Zz/+.-", "x" * 12, "-----BEGIN ", "RSA ",
          "PRIVATE KEY-----", "ghp_" + "a1" * 20, "xoxb-" + "1a" * 9, "sk_live_" + "Q" * 24, ",", ". ", "K"]


def base_spans(text):
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, a, b) for a, _, kind, b in sorted(spans)]


@pytest.fixture(scope="module")
def scanner():
    return secret_scan.SecretScanner()


def test_equals_plain_regular_expressions(scanner):
    draw = random.Random(11)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 60))) for _ in range(4000)] + [None, ""]
    found = scanner.scan(pa.array(texts))
    assert len(found) == len(texts)
    kinds = set()
    for text, spans in zip(texts, found):
        kinds |= {k for _, k, _ in spans}
        assert [(scanner.rules[k].kind, a, b) for a, k, b in spans if k < 3] == base_spans(text or ""), text
        for i, rule in enumerate(scanner.rules[3:], 3):
            want = [m.span() for m in re.finditer(rule.pattern, text or "") if len(m[0]) >= rule.least]
            assert [(a, b) for a, k, b in spans if k == i] == want
    assert kinds == set(range(len(scanner.rules)))


def test_very_long_texts(scanner):
    """One secret of a million letters, and a million short words."""
    texts = ["token=" + "a" * 1_000_000, "deadbeef " * 200_000 + "0123456789abcdef0"]
    assert [[s for s in row if s[1] == 0] for row in scanner.scan(pa.array(texts))] == [[(0, 0, 1_000_006)], []]
    assert scanner.scan(pa.array(texts))[1] == [(1_800_000, 2, 1_800_017)]


def test_refuses_patterns_that_need_later_text():
    with pytest.raises(ValueError):
        automaton.Automaton([automaton.Pattern("ab(cd)*")])
    with pytest.raises(ValueError):
        automaton.Pattern("a*")


def test_report(spark, documents):
    text = "é password: abcdefghijkl and deadbeefdeadbeef"
    rows = [(1, text, None, None), (2, None, None, None), (3, "", None, None), (None, text, None, None), (1, text, None, None)]
    got = {(r["doc_id"], r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"], r["spans"])
           for r in secret_scan.secret_report(documents(rows)).collect()}
    spans = "assign:2:24,hex:29:45"
    full = (1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    none = (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert got == {(1, *full), (None, *full), (2, *none), (3, *none)}
    assert secret_scan.secret_report(documents(rows).where(F.lit(False))).count() == 0
