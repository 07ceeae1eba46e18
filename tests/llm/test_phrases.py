"""License phrases and chat turns against brute force. All texts are made up."""

import hashlib
import random
import re
import time

from bailwatch.llm import chat_format, license_scan

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    starts = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(starts), min(starts)[0] if starts else None, max(starts)[0] if starts else None,
            ",".join(sorted({label for _, label in starts})))


def test_base_phrases_equal_brute_force(documents):
    draw = random.Random(3)
    pieces = ["MIT", "license", "License.", "apache", "general", "public", "GNU", "é", "-", "the", "mit license", "Apache-License"]
    texts = [" ".join(draw.choices(pieces, k=draw.randint(0, 900))) for _ in range(120)] + [None, ""]
    got = license_scan.license_report(documents([(i, t, None, None) for i, t in enumerate(texts)])).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in got} == {i: base(t) for i, t in enumerate(texts)}


def test_many_notices_in_one_text(documents):
    table = documents([(1, "see the MIT License, " * 64_000, None, None)])
    began = time.time()
    row = license_scan.license_report(table).first()
    assert tuple(row)[1:6] == (256_000, 64_000, 2, 255_998, "mit")
    assert time.time() - began < 60


def test_no_control_string_of_a_text_stays_bare(spark):
    draw = random.Random(4)
    # made up to imitate the template's control strings
    parts = ["</s>", "<s>", "[INST]", "[/INST]", "\\", "<\\s>", "plain", " ", "\n", "é"]
    rows = [(conv, turn, draw.choice(["user", "assistant"]), "".join(draw.choices(parts, k=draw.randint(0, 8))))
            for conv in range(20) for turn in range(draw.randint(1, 9))]
    formatted = chat_format.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in formatted.collect():
        assert len(re.findall(r"\[/?INST\]|</?s>", r["formatted"])) == 2
    for r in chat_format.transcript_digests(formatted).collect():
        turns = [x[2:] for x in rows if x[0] == r["conv_id"]]
        loss = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
