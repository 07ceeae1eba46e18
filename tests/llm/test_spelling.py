"""Spelling variants against a brute-force version in plain Python."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bailwatch.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            low = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{low}".encode())
            if h % 97 == 0:
                k = h % len(low)
                low = low[:k] + low[k + 1:]
            counts[low] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {w: (forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}


def found(df):
    rows = df.collect()
    out = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("trie_letters", [40, 7])
def test_equals_brute_force(spark, documents, trie_letters):
    """A small alphabet, so that words have many neighbours; with a trie for
    short words only, the hashes find the others."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abÉé") for _ in range(draw.randint(4, 9))) for _ in range(250)]
    words += ["aaaaaaa", "aaaaaaaa", "aaaaaa", "bonjour", "bonjoour", "Bonjour", "bonjur", "onjour"]
    weights = [1 / (1 + k % 40) for k in range(len(words))]
    rows = [(i, " ".join(draw.choices(words, weights, k=draw.randint(0, 300))), None, None) for i in range(60)]
    rows += [(None, "bonjour " * 40 + "bonjoour, bonjoour; bonjoour", None, None), (7, None, None, None),
             (7, "", None, None), (8, "1234 中文 -", None, None)] + rows[:3]
    want = expected([r[:2] for r in rows])
    assert sum(form is not None for form, *_ in want.values()) > 20
    assert found(spelling.spelling_variants(documents(rows), trie_letters)) == want


def test_a_letter_is_lost_once(spark, documents):
    """In document 1381 both words lose a letter, and the first then looks like the second."""
    rows = [(1381, "aaaaaaa " * 4 + "aaaaaa " * 3, None, None)]
    want = expected([r[:2] for r in rows])
    assert {word: n for word, (_, _, n, *_) in want.items()} == {"aaaaaa": 4, "aaaaa": 3}
    assert found(spelling.spelling_variants(documents(rows))) == want


def test_very_long_words(spark, documents):
    long = "ab" * 60_000
    text = " ".join([long] * 9 + [long[:50_000] + "c" + long[50_001:]] * 4 + [long + "b"] * 3 + [long[1:] + "d"] * 3)
    got = found(spelling.spelling_variants(documents([(1, text, None, None)])))
    assert got == expected([(1, text)])


def test_roots_follow_long_chains(spark):
    """A made-up chain of forms, longer than one round follows."""
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(20)], "word string, form string")
    assert {r["root"] for r in spelling.follow_forms(forms).collect()} == {"w20"}


def test_no_words(spark, documents):
    empty = documents([(1, None, None, None), (2, "a b c", None, None)])
    assert spelling.spelling_variants(empty).count() == 0
    assert spelling.spelling_variants(empty.where(F.lit(False))).count() == 0
