"""Exact and near duplicates against brute force."""

import hashlib
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from bailwatch import session
from bailwatch.llm import exact_dedup, ngram_join
from bailwatch.llm.prefix_tree import link_sets


def _components(sets, percent):
    parent = list(range(len(sets)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                parent[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(sets))]


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_prefix_tree_equals_all_pairs():
    pick = random.Random(3)
    for _ in range(150):
        percent = pick.choice([50, 80, 90, 100])
        bases = [pick.sample(range(60), pick.randint(1, 40)) for _ in range(3)]
        sets = []
        for _ in range(pick.randint(0, 20)):
            one = set(pick.choice(bases))
            for _ in range(pick.randint(0, 4)):
                one ^= {pick.randrange(60)}
            sets.append(one)
        found = link_sets([np.array(sorted(s), np.uint64) for s in sets], percent)
        assert found.tolist() == _components(sets, percent)


def test_linked_sets_share_a_signature():
    pick = np.random.default_rng(5)
    for percent in (80, 90):
        for n in (*range(2, 60), 300, 1000):
            a = np.unique(pick.integers(0, 2**63, n, dtype=np.uint64))
            most = 2 * len(a) * (100 - percent) // (100 + percent)
            b = np.union1d(a[most // 2:], pick.integers(0, 2**63, most // 2, dtype=np.uint64))
            both = len(np.intersect1d(a, b))
            if len(np.setxor1d(a, b)) and 100 * both >= percent * (len(a) + len(b) - both):
                for common in (None, a[::2], a):
                    assert np.intersect1d(ngram_join.signatures(a, percent, common),
                                          ngram_join.signatures(b, percent, common)).size


def _edited_texts(seed, n):
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    originals = [[pick.choice(vocabulary) for _ in range(pick.choice([2, 8, 40, 200]))] for _ in range(6)]
    out = []
    for _ in range(n):
        words = list(pick.choice(originals))
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(len(words))] = pick.choice(vocabulary).upper()
        out.append("  ".join(words))
    return out


def test_near_duplicates_equal_brute_force(documents):
    texts = [None, "", " \n\t", "one", "One", "one two", *_edited_texts(1, 80), "ü" * 5000]
    table = documents([(i, t, "s", "en") for i, t in enumerate(texts)])
    for words, percent in ((3, 90), (5, 80)):
        sets = [_shingles(t, words) for t in texts]
        expected = [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, _components(sets, percent)))]
        got = ngram_join.near_duplicates(table, words, percent).orderBy("doc_id").collect()
        assert [tuple(r) for r in got] == expected


def test_large_groups_meet_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 7)
    texts = _edited_texts(2, 60)
    table = documents([(i, t, "s", "en") for i, t in enumerate(texts)])
    sets = [_shingles(t, 3) for t in texts]
    got = ngram_join.near_duplicates(table, 3, 80).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == _components(sets, 80)


def test_every_link_is_counted_once(documents, monkeypatch):
    texts = [None, "", "one", "One", *_edited_texts(4, 90)]
    table = documents([(i, t, "s", "en") for i, t in enumerate(texts)])
    sets = [_shingles(t, 3) for t in texts]
    expected = [sum(1 for j, b in enumerate(sets) if i != j and a and b and 100 * len(a & b) >= 80 * len(a | b))
                for i, a in enumerate(sets)]
    for block_sets in (ngram_join.BLOCK_SETS, 7):
        monkeypatch.setattr(ngram_join, "BLOCK_SETS", block_sets)
        got = ngram_join.near_duplicates(table, 3, 80, counted=True).orderBy("doc_id").collect()
        assert [r["n_links"] for r in got] == expected
        assert [r["component_id"] for r in got] == _components(sets, 80)


def test_one_of_each_near_copy_stays_with_all_columns(documents):
    text = " ".join(f"w{i}" for i in range(100))
    table = documents([(5, text, "s", "en"), (3, text + " end", "s", "en"), (9, None, None, None), (8, "", None, None)])
    kept = ngram_join.keep_first_of_each(table)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 8, 9]


def test_equal_texts_group_and_the_largest_id_stays(documents):
    long = "Sentence one. " * 2000 + "x" * 9000
    texts = ["a", "a", "a ", None, "", long, long, long + ".", "A"]
    table = documents([(i, t, "s", "en") for i, t in enumerate(texts)])
    got = exact_dedup.duplicate_groups(table).orderBy("doc_id").collect()
    for i, row in enumerate(got):
        same = [j for j, t in enumerate(texts) if (t or "") == (texts[i] or "")]
        digest = hashlib.sha256((texts[i] or "").encode()).hexdigest()
        assert tuple(row) == (i, max(same), len(same), i == max(same), digest)
    assert sorted(r["doc_id"] for r in exact_dedup.drop_duplicates(table).collect()) == [1, 2, 4, 6, 7, 8]


def test_rows_with_null_or_repeated_ids_are_judged_alone(documents):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(1, "a"), (None, "a"), (None, "b"), (2, "c"), (2, "a"), (3, "d"), (3, "d"), (4, long), (5, long + " end"), (5, "e")]
    table = documents([(i, t, "s", "en") for i, t in rows])
    once = exact_dedup.drop_duplicates(table)
    assert once.columns == table.columns
    expected = [(None, "b"), (2, "a"), (2, "c"), (3, "d"), (4, long), (5, "e"), (5, long + " end")]
    assert sorted(((r["doc_id"], r["text"]) for r in once.collect()), key=str) == sorted(expected, key=str)
    kept = ngram_join.keep_first_of_each(once).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == sorted(expected[:-1], key=str)


def test_chunks_rebuild_the_text_and_colliding_identifiers_are_replaced(documents):
    texts = ["One. " * 300, "Two. " * 300, "ab\n" * 5000, "é" * 10000, "no end"]
    table = documents([(i, t, "s", "en") for i, t in enumerate(texts)])
    joined = table.select(F.array_join(exact_dedup.chunks(F.col("text")), "").alias("t"), "text")
    assert joined.where("t != text").count() == 0
    weak = (lambda chunk: F.length(chunk), *exact_dedup.IDENTIFIERS)
    assert not exact_dedup.identifier_is_exact(table, weak[0])
    assert exact_dedup.duplicate_groups(table, weak).where("group_size > 1").count() == 0


def test_empty_tables(documents):
    none = documents([])
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert ngram_join.near_duplicates(none).count() == 0


def test_common_shingles_form_no_candidate_groups(spark, documents, monkeypatch):
    """Made-up texts that share a passage and little else: the passage alone makes
    no candidates, and texts that differ by one word still do."""
    monkeypatch.setattr(ngram_join, "SAMPLED_ONE_IN", 1)
    monkeypatch.setattr(ngram_join, "COMMON_TEXTS", 20)
    passage = " ".join(f"common{i}" for i in range(60))
    texts = [passage + " " + " ".join(f"own{n}x{i}" for i in range(600)) for n in range(80)]
    texts += [t + " more" for t in texts[:10]] + [passage, passage + " end"]
    rows = documents([(i, t, None, None) for i, t in enumerate(texts)])
    few = ngram_join.candidate_groups(rows, 5, 80, 4).count()
    monkeypatch.setattr(ngram_join, "COMMON_TEXTS", 1000)
    assert few < ngram_join.candidate_groups(rows, 5, 80, 4).count() / 3
    monkeypatch.setattr(ngram_join, "COMMON_TEXTS", 20)
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(rows).collect()}
    assert found == {**{i: i for i in range(80)}, **{80 + i: i for i in range(10)}, 90: 90, 91: 90}


def _shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    names = blocks.getAllFiles().mkString("|").split("|")
    return {name for name in names if "shuffle_" in name and name.endswith(".data")}


def _left_after_release(spark, before):
    session.release_shuffles(spark)
    deadline = time.monotonic() + 20
    while (left := _shuffle_files(spark) - before) and time.monotonic() < deadline:
        time.sleep(0.1)
    return left


def test_finished_steps_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    assert len(session.store(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts").collect()) == 7
    assert _shuffle_files(spark) - before
    assert not _left_after_release(spark, before)


def test_the_latest_step_leaves_no_shuffle_files(spark):
    session.release_shuffles(spark)
    before = _shuffle_files(spark)
    session.store(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert _shuffle_files(spark) - before
    assert not _left_after_release(spark, before)
