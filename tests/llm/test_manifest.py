"""The dataset manifest against a brute-force version in plain Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from bailwatch.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    doc_id, _, source, lang = row
    fields = (doc_id, source, lang, 0, text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def climb(digests, place, digest):
    """The root over ``digests``, the siblings met from ``place``, and where
    ``digest`` in that place leads."""
    siblings = []
    while len(digests) > 1:
        run = digests[place - place % 8:place - place % 8 + 8]
        before, after = run[:place % 8], run[place % 8 + 1:]
        siblings += before + after
        digest = sha("".join([*before, digest, *after]))
        digests = [sha("".join(digests[i:i + 8])) for i in range(0, len(digests), 8)]
        place //= 8
    return digests[0], siblings, digest


def expected(rows):
    languages = sorted({r[3] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [sorted(((r[0] is not None, r[0] or 0), leaf(r, r[1]), r) for r in rows if r[3] == lang) for lang in languages]
    subroots = [climb([d for _, d, _ in tree], 0, "")[0] for tree in trees]
    out = []
    for t, tree in enumerate(trees):
        for place, (_, digest, row) in enumerate(tree):
            doc_id, text = row[:2]
            if text is not None and doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            _, inner, folded = climb([d for _, d, _ in tree], place, leaf(row, text))
            root, outer, folded = climb(subroots, t, folded)
            out.append((doc_id, digest, subroots[t], root, sha("".join(inner + outer)), folded, folded == root))
    return out


def key(row):
    return tuple((v is not None, v) for v in row)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {"en": 9, None: 1}, {"en": 530, "de": 64, "é": 65, None: 3, "": 1},
                                   {f"l{i}": i % 4 + 1 for i in range(70)}])
def test_equals_brute_force(spark, documents, sizes):
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7, (None, "", "Été À Paris " * n, "plain", "UPPER " * 3)[n % 5], (None, "web")[n % 2], lang))
    rows += rows[:2] + [(None, "No Id", None, next(iter(sizes)))] if n > 9 else []
    got = [tuple(r) for r in manifest.verify_manifest(documents(rows).withColumn("n_chars", F.lit(0)).repartition(5)).collect()]
    assert sorted(got, key=key) == sorted(expected(rows), key=key)
    if n > 9:
        assert 0 < sum(r[-1] for r in got) < len(got)


def test_no_rows(spark, documents):
    empty = documents([(1, "x", None, None)]).withColumn("n_chars", F.lit(0)).where(F.lit(False))
    assert manifest.verify_manifest(empty).count() == 0
