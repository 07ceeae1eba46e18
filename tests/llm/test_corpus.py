"""Mixing, packing, languages, licenses, tokens, chats, pages and vectors."""

import json
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bailwatch.llm import (chat_format, html_text, language_id, license_scan, mixing, packing, token_counts,
                           vector_search)
from bailwatch.llm.textbytes import BLOCK_BYTES


def _targets(sizes, passes=3):
    """Share by weight again and again, stopping sources at their cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), float(sum(sizes.values()))
    while left > 1e-6:
        open_ = [s for s in order if target[s] < passes * sizes[s] - 1e-9]
        if not open_:
            break
        share, left_now = sum(weight[s] for s in open_), left
        for s in open_:
            more = min(left_now * weight[s] / share, passes * sizes[s] - target[s])
            target[s] += more
            left -= more
    return target


def test_mix_meets_its_targets(documents):
    pick = random.Random(4)
    rows = [(i, " ".join(["word"] * pick.randint(0, 60)), s, "en")
            for i, s in enumerate(pick.choices(["a", "b", "c", "d", None, "é"], [50, 5, 1, 20, 3, 8], k=900))]
    rows += [(1000, None, "a", "en"), (1001, "one", "tiny", "en")]
    table = documents(rows)
    got = mixing.mix_report(table).collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected, source_of = _targets(sizes), {r[0]: r[2] for r in rows}
    taken = dict.fromkeys(sizes, 0)
    for row in got:
        source = source_of[row["doc_id"]]
        assert row["source_size"] == sizes[source] and row["target"] == pytest.approx(expected[source])
        assert row["taken"] in [n * row["size"] for n in range(4)]
        taken[source] += row["taken"]
    for source in sizes:
        assert abs(taken[source] - expected[source]) <= 30
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_report(table.repartition(7)).collect()))
    mixed = mixing.mix_documents(table)
    assert mixed.columns == table.columns
    assert mixed.count() == sum(r["taken"] // r["size"] for r in got if r["size"])


@pytest.fixture
def small_vocabulary(tmp_path):
    """Every byte is a token, and so is a w after a space."""
    path = tmp_path / "vocabulary.json"
    path.write_text(json.dumps({"model": {"merges": [["\u0120", "w"]]}}))
    return str(path)


def test_every_word_is_packed_once(documents, small_vocabulary):
    pick = random.Random(6)
    sizes = [0, 1, 4096, 4097, 9000, *(pick.randint(1, 900) for _ in range(200))]
    table = documents([(i, " w" * n if n else None, "s", "en") for i, n in enumerate(sizes)])
    got = packing.pack_documents(table, shard_pieces=60, vocabulary=small_vocabulary).collect()
    words, sequences = dict.fromkeys(range(len(sizes)), 0), {}
    for r in sorted(got, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == words[r["doc_id"]]
        words[r["doc_id"]] += r["length"]
        if r["length"]:
            sequences.setdefault((r["sequence_id"], r["capacity"]), []).append((r["position"], r["length"]))
    assert list(words.values()) == sizes
    for (_, capacity), pieces in sequences.items():
        at = 0
        for position, length in sorted(pieces):
            assert position == at
            at += length
        assert capacity == min(c for c in packing.CAPACITIES if c >= at)
    assert sum(sizes) / sum(c for _, c in sequences) > 0.95


def test_sequences_are_measured_in_tokens(documents, small_vocabulary):
    texts = ["语" * 3000, " w" * 10, "abc", None]
    table = documents([(i, t, "s", "en") for i, t in enumerate(texts)])
    got = packing.pack_documents(table, vocabulary=small_vocabulary).orderBy("doc_id", "piece").collect()
    assert [(r["doc_id"], r["start"], r["length"]) for r in got] == [
        (0, 0, 4096), (0, 4096, 4096), (0, 8192, 808), (1, 0, 10), (2, 0, 3), (3, 0, 0)]


def _invented(pick, letters, n):
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 8))) for _ in range(n))


def test_languages_of_held_out_texts(documents):
    pick = random.Random(8)
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "éèàmnopq"}
    rows = [(i, _invented(pick, alphabets[lang], pick.randint(5, 60)), "s", lang)
            for i, lang in enumerate(pick.choices(list(alphabets), k=600))]
    rows += [(900, None, "s", "aa"), (901, "", "s", None), (902, "123 ... !", "s", "bb")]
    table = documents(rows)
    got = {r["doc_id"]: r for r in language_id.identify_languages(table).collect()}
    held = [r for r in rows[:600] if got[r[0]]["held_out"]]
    assert len(held) > 60 and sum(got[r[0]]["lang_pred"] == r[3] for r in held) / len(held) > 0.95
    assert {got[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in got.values())
    kept = language_id.keep_identified(table)
    assert kept.columns == table.columns and kept.count() == 600
    nothing = language_id.identify_languages(documents([(1, "text", "s", None)])).first()
    assert nothing["lang_pred"] == "und"


def test_license_rules_and_base_phrases(documents):
    texts = {
        "Released under the MIT License.": ("mit", 1.0),
        "Licensed under the Apache License, Version 2.0": ("apache,apache-2.0", 1.0),
        "SPDX-License-Identifier: BSD-3-Clause": ("bsd-3-clause", 1.0),
        "Licensed under CC BY-NC 4.0.": ("cc-by-nc", 1.0),
        "GNU Lesser General Public License v2.1": ("gpl,lgpl-2.1", 0.7),
        "mit license MIT license, mit-license": ("mit", 0.7),
        "Er kam mit Lizenz und bsd": ("", 0.0),
        None: ("", 0.0), "": ("", 0.0),
    }
    table = documents([(i, t, "s", "en") for i, t in enumerate(texts)])
    got = license_scan.license_report(table).orderBy("doc_id").collect()
    assert [(r["labels"], r["score"]) for r in got] == list(texts.values())
    assert tuple(got[5])[1:5] == (6, 3, 0, 4)
    assert tuple(got[7])[1:5] == (0, 0, None, None)


def test_every_license_rule_passes_the_gate():
    for label, keyword, name in license_scan.NAMES:
        assert re.search(license_scan.GATE, " " + keyword) or re.search("licen|gpl|cc0|bsd|creative|public domain|mit no", name), label


def test_token_counts_equal_the_library(documents):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of the vocabulary")
    path = f"{folder}/{token_counts.VOCABULARY}"
    pick = random.Random(9)
    parts = ["a", " ", "\n", "\x85", "\xa0", "é", "中", "½", "ا", "<|endoftext|>", "'s", "1", "_", "\x00", "\r", "the", "ing", "😀"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(300)] + ["ab" * 20000, None]
    library = tokenizers.Tokenizer.from_file(path)
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    table = documents([(i, t, "s", "en") for i, t in enumerate(texts)])
    got = token_counts.count_tokens(table, path).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in got] == expected
    assert [r["n_bytes"] for r in got] == [len((t or "").encode()) for t in texts]


def test_pretokens_are_counted_together(tmp_path, monkeypatch):
    """Only a very long pretoken is merged on its own; the others give the same counts as if they were."""
    merges = ["a b", "b a", "ab a", "Ġ a", "a a", "aba b", "Ġa b", "c c", "cc c"]
    path = tmp_path / "merges.json"
    path.write_text(json.dumps({"model": {"merges": merges}, "added_tokens": [{"content": "<end>"}]}))
    counter = token_counts.TokenCounter(str(path))
    pick = random.Random(12)
    words = [" " * pick.randint(0, 1) + "".join(pick.choices("abc", k=pick.randint(1, 64 - 1))) for _ in range(500)]
    expected = [counter.count_pretoken(w.encode()) for w in words]
    alone = []
    count_pretoken = counter.count_pretoken
    monkeypatch.setattr(counter, "count_pretoken", lambda p: alone.append(p) or count_pretoken(p))
    assert counter.count(pa.array(words)).tolist() == expected
    assert alone == []
    assert counter.count(pa.array(["ab" * 100, None, "", "ab<end>ab", "<end>"])).tolist() == [count_pretoken(b"ab" * 100), 0, 0, 3, 1]
    assert alone == [b"ab" * 100]


def test_ngrams_lower_one_block_of_texts_at_a_time(monkeypatch):
    texts = pa.array(["Élan vital " * 3000, None, "", "ab"] * 40)
    lowered, lower = [], language_id.pc.utf8_lower
    monkeypatch.setattr(language_id.pc, "utf8_lower", lambda t: lowered.append(sum(len((x or "").encode()) for x in t.to_pylist())) or lower(t))
    blocks = list(language_id.ngrams(texts))
    assert max(lowered) <= BLOCK_BYTES
    assert [b[0] for b in blocks] == [0] + [b[1] for b in blocks[:-1]] and blocks[-1][1] == len(texts)
    alone = [g for i in range(len(texts)) for _, _, g, _ in language_id.ngrams(texts.slice(i, 1))]
    assert np.array_equal(np.concatenate([b[2] for b in blocks]), np.concatenate(alone))


def test_chats_read_back_exactly(spark):
    # made up to imitate the template's control strings
    parts = ["</s>", "<s>", "[INST]", "[/INST]", "\\", "[\\INST]", "<\\\\s>", "\n", "user", "é", "[", "/"]
    pick = random.Random(10)
    turns = [(pick.choice(["user", "assistant", "", "a\nb", "[INST]"]), "".join(pick.choices(parts, k=pick.randint(0, 9))))
             for _ in range(500)]
    text = "".join(chat_format.render(*t) for t in turns)
    assert [t[:2] for t in chat_format.parse(text)] == turns
    assert chat_format.render("assistant", "plain") == "<s>plain</s>"
    table = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", None), (None, None, None, None)],
                                  "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.transcript_digests(chat_format.format_turns(table)).collect()}
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[None]["n_turns"]) == (2, 1, 1)


def test_main_text_of_a_page():
    text = "Long enough to be a paragraph of the article, with more words."
    page = f"""<html><head><title>t</title><script>if (a<b) "<p>"</script></head><body class="has-sidebar">
      <header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies for all of it.</div>
      <div id=main><article><h1>Title &amp; more</h1><p>{text}<br>Next&nbsp;line <b>bold</b><p>{text}
      <form><input>Send</form><div class="comments"><p>{text} says a reader</p></div></article></div>
      <aside><p>{text}</p></aside><footer>&copy; 2020</footer></body></html>"""
    assert html_text.main_text(page) == f"Title & more\n\n{text} Next line bold\n\n{text}"
    divs = f"<body><ul><li><a href=1>one</a><li><a href=2>two</a></ul><div><p>{text}</p><p>{text}</p></div><p class=ad>Buy</p>"
    assert html_text.main_text(divs) == f"{text}\n\n{text}"
    assert [html_text.main_text(h) for h in (None, "", "<p>", "plain", "<" * 50)][:4] == ["", "", "", "plain"]
    assert html_text.main_text("<div>" * 3000 + text) == text


def test_vector_search_recall_and_odd_vectors(spark):
    pick = np.random.default_rng(11)
    centres = pick.normal(size=(30, 16))
    vectors = (centres[pick.integers(0, 30, 3000)] + 0.4 * pick.normal(size=(3000, 16))).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(5000, None, "x"), (5050, [0.0] * 16, "x"), (5100, [float("nan")] + [1.0] * 15, "x"), (5150, [None] * 16, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, leaf string")
    got = {}
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        near = np.round((exact * exact[q]).sum(axis=1), 12)
        near[q] = -2
        hits += len(set(got[q]) & set(np.lexsort((np.arange(3000), -near))[:5].tolist()))
    assert set(got) == set(range(0, 3000, 50)) and hits / (60 * 5) > 0.9
    assert got[100] == [101, 102, 103, 104, 105]
    few = vector_search.nearest_vectors(table.where("vec_id in (0, 1, 2)"), F.col("vec_id") % 50 == 0)
    assert few.count() == 2
    assert vector_search.nearest_vectors(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_empty_tables(documents, spark, small_vocabulary):
    none = documents([])
    assert mixing.mix_report(none).count() == mixing.mix_documents(none).count() == 0
    assert packing.pack_documents(none, vocabulary=small_vocabulary).count() == 0
    assert language_id.identify_languages(none).count() == 0
    assert license_scan.license_report(none).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_main_text(pages).count() == 0
