"""License scan with ordered signature rules.

Each rule is a regular expression over the text's words with a label, a
priority and a confidence. A text first passes a gate of a few word stems,
then each rule runs only where its own keyword occurs. Of overlapping
detections, one that lies inside another of the same or a higher priority is
dropped, so a full notice hides the bare name in it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bailwatch.session import store

# Phrases that are always reported, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_L = "licen[sc]e"


def _v(*digits: str) -> str:
    return "(?: version| v)? v?" + " ".join(digits) + "(?: only| or later)?"


# Label, keyword and name of each license, in lower-case words with single
# spaces ("2.0" reads "2 0"). More specific names come first.
NAMES = (
    ("agpl-3.0", "affero", f"(?:gnu )?affero general public {_L}{_v('3')}(?: 0)?"),
    ("agpl", "affero", f"(?:gnu )?affero general public {_L}"),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl{_v('3')}(?: 0)?"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser general public {_L}{_v('2', '1')}"),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser general public {_L}{_v('3')}(?: 0)?"),
    ("lgpl", "lesser", f"(?:gnu )?lesser general public {_L}"),
    ("lgpl-2.0", "library general", f"(?:gnu )?library general public {_L}{_v('2')}(?: 0)?"),
    ("lgpl", "lgpl", f"(?:gnu )?lgpl(?:{_v('[23]')}(?: [01])?)?"),
    ("gpl-3.0", "general public", f"(?:gnu )?general public {_L}{_v('3')}(?: 0)?"),
    ("gpl-2.0", "general public", f"(?:gnu )?general public {_L}{_v('2')}(?: 0)?"),
    ("gpl", "general public", f"(?:gnu )?general public {_L}"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl{_v('3')}(?: 0)?"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl{_v('2')}(?: 0)?"),
    ("gfdl", "free documentation", f"(?:gnu )?free documentation {_L}(?:{_v('1', '[123]')})?"),
    ("apache-2.0", "apache", f"apache (?:software )?{_L}{_v('2')}(?: 0)?"),
    ("apache-1.1", "apache", f"apache (?:software )?{_L}{_v('1', '[01]')}"),
    ("apache", "apache", f"apache (?:software )?{_L}"),
    ("mit", "mit licen", f"mit {_L}"),
    ("mit", "expat", f"expat {_L}"),
    ("mit-0", "mit no attribution", f"mit no attribution(?: {_L})?"),
    ("x11", "x11", f"x11 {_L}"),
    ("bsd-2-clause", "bsd", f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd)(?: {_L})?"),
    ("bsd-3-clause", "bsd", f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|new bsd|modified bsd|revised bsd)(?: {_L})?"),
    ("bsd-4-clause", "bsd", f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: {_L})?"),
    ("0bsd", "bsd", f"(?:0bsd|zero clause bsd)(?: {_L})?"),
    ("bsd", "bsd", f"bsd(?: style)? {_L}"),
    ("isc", "isc", f"isc {_L}"),
    ("mpl-2.0", "mozilla", f"mozilla public {_L}{_v('2', '0')}"),
    ("mpl-1.1", "mozilla", f"mozilla public {_L}{_v('1', '[01]')}"),
    ("mpl", "mozilla", f"mozilla public {_L}"),
    ("epl-2.0", "eclipse", f"eclipse public {_L}{_v('2', '0')}"),
    ("epl-1.0", "eclipse", f"eclipse public {_L}{_v('1', '0')}"),
    ("epl", "eclipse", f"eclipse public {_L}"),
    ("eupl", "european union", f"european union public {_L}(?:{_v('1', '[012]')})?"),
    ("cddl", "common development", f"common development and distribution {_L}(?:{_v('1', '[01]')})?"),
    ("cpl-1.0", "common public", f"common public {_L}(?:{_v('1', '0')})?"),
    ("artistic-2.0", "artistic", f"artistic {_L}{_v('2', '0')}"),
    ("artistic", "artistic", f"(?:perl )?artistic {_L}"),
    ("bsl-1.0", "boost", f"boost software {_L}(?:{_v('1', '0')})?"),
    ("busl-1.1", "business source", f"business source {_L}(?:{_v('1', '1')})?"),
    ("sspl", "server side", f"server side public {_L}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_L}"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "do what", f"do what the fuck you want to public {_L}"),
    ("psf", "python", f"python(?: software foundation)? {_L}(?:{_v('2')}(?: 0)?)?"),
    ("php", "php", f"php {_L}(?:{_v('3', '0?1')})?"),
    ("ruby", "ruby", f"ruby {_L}"),
    ("openssl", "openssl", f"openssl {_L}"),
    ("ofl-1.1", "open font", f"(?:sil )?open font {_L}(?:{_v('1', '1')})?"),
    ("odbl", "open database", f"open database {_L}(?:{_v('1', '0')})?"),
    ("ms-pl", "microsoft public", f"microsoft public {_L}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {_L}"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("public-domain", "public domain", "(?:in|into|to) the public domain"),
    *((f"cc-{kind}", "cc by", f"cc {kind.replace('-', ' ')}(?: [1-4] [05])?")
      for kind in ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")),
    *((f"cc-{kind}", "creative commons", f"creative commons attribution{words}(?: [1-4] [05])?(?: international)?(?: {_L})?")
      for kind, words in (("by-nc-nd", " non ?commercial no ?deriv(?:ative)?s"), ("by-nc-sa", " non ?commercial share ?alike"),
                          ("by-nc", " non ?commercial"), ("by-nd", " no ?deriv(?:ative)?s"), ("by-sa", " share ?alike"), ("by", ""))),
)

# Sentences that open or identify a license's own text.
TEXTS = (
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "free software", "this program is free software you can redistribute it and or modify it"),
    ("apache-2.0", "you may not use this file", "you may not use this file except in compliance with the license"),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "provided as is", "this software is provided as is without any express or implied warranty"),
    ("proprietary", "all rights reserved", "all rights reserved"),
)

# How a name is used: priority, confidence and pattern around the name.
FORMS = (
    (3, 1.0, "(?:licensed|released|distributed|published|available|offered|provided|covered|shared) under "
             "(?:(?:the|a|an) )?(?:terms (?:and conditions )?of (?:the )?)?(?:gnu )?{name}"),
    (3, 0.9, "(?:subject to|governed by|terms of|according to|see|read) (?:the )?{name}"),
    (4, 1.0, "spdx license identifier {tag}"),
    (2, 0.7, "{name}"),
)

# Every rule's text holds one of these stems at the start of a word.
GATE = (r" (?:licen[sc]|unlicense|a?l?gpl|spdx|cc0? |creative commons|public domain|mit no|(?:free|0)?bsd"
        r"|permission (?:is hereby|to use)|redistribution and|free software"
        r"|you may not use|free and unenc|provided as is|all rights res)")


BLOCK_MATCHES = 256


def rules() -> list[tuple[str, str, str, int, float]]:
    """Label, keyword, pattern, priority and confidence of every rule."""
    out = [(label, keyword, pattern, 5, 1.0) for label, keyword, pattern in TEXTS]
    tags = set()
    for label, keyword, name in NAMES:
        for priority, confidence, form in FORMS:
            if "{tag}" not in form:
                out.append((label, keyword, form.replace("{name}", f"(?:{name})"), priority, confidence))
            elif label not in tags:
                tags.add(label)
                tag = re.sub(r"[^a-z0-9]+", " ", label)
                out.append((label, f"identifier {tag}", form.replace("{tag}", tag), priority, confidence))
    return out


def word_line(text: Column) -> Column:
    """The lower-cased words of a text, each with one space before it and one
    at the end; a text without words gives one space."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), capitals, capitals.lower()),
                             r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit(" "), F.trim(words), F.when(F.trim(words) == "", "").otherwise(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _places(line: Column, pattern: Column) -> Column:
    """First and last word of every match, from the word counts of the matches
    and of the text between them. Running sums are taken in blocks, since a list
    is copied whenever it grows."""
    gaps = F.transform(F.split(line, pattern, -1), _spaces)
    hits = F.transform(F.regexp_extract_all(line, pattern, F.lit(0)), _spaces)
    pairs = _let(hits, lambda h: F.arrays_zip(F.slice(gaps, F.lit(1), F.size(h)).alias("gaps"), h.alias("hits")))

    def blocks(matches: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(matches) / BLOCK_MATCHES).cast("int"))
        return F.transform(numbers, lambda i: F.slice(matches, i * BLOCK_MATCHES + 1, F.lit(BLOCK_MATCHES)))

    def words_in(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, x: n + x["gaps"] + x["hits"])

    def before_each(sums: Column) -> Column:
        start = F.struct(F.lit(-1).alias("at"), F.array().cast("array<int>").alias("found"))
        return F.aggregate(sums, start, lambda done, n: F.struct(
            (done["at"] + n).alias("at"), F.concat(done["found"], F.array(done["at"])).alias("found")), lambda done: done["found"])

    def placed(block: Column, before: Column) -> Column:
        start = F.struct(before.alias("at"), F.array().cast("array<struct<first:int,last:int>>").alias("found"))

        def step(done: Column, x: Column) -> Column:
            first = done["at"] + x["gaps"]
            place = F.struct(first.alias("first"), (first + x["hits"]).alias("last"))
            return F.struct((first + x["hits"]).alias("at"), F.concat(done["found"], F.array(place)).alias("found"))

        return F.aggregate(block, start, step, lambda done: done["found"])

    return _let(_let(pairs, blocks), lambda parts: F.flatten(
        F.zip_with(parts, before_each(F.transform(parts, words_in)), placed)))


def detections(line: Column) -> Column:
    """All matches of all rules in a word line."""
    fields = ("label", "keyword", "pattern", "priority", "confidence")
    given = json.dumps([dict(zip(fields, (label, keyword, f"(?<= )(?:{pattern})(?= )", priority, confidence)))
                        for label, keyword, pattern, priority, confidence in rules()])
    table = F.from_json(F.lit(given), "array<struct<label:string,keyword:string,pattern:string,"
                                      "priority:int,confidence:double>>")
    near = F.filter(table, lambda r: F.contains(line, r["keyword"]))
    return F.flatten(F.transform(near, lambda r: F.transform(_places(line, r["pattern"]), lambda p: F.struct(
        p["first"].alias("first"), p["last"].alias("last"), r["label"].alias("label"),
        r["priority"].alias("priority"), r["confidence"].alias("confidence")))))


def _labelled(line: Column, phrase: str, label: str) -> Column:
    """The starts of a phrase with its label."""
    return F.transform(_places(line, F.lit(f"(?<= )(?:{phrase})(?= )")), lambda p: F.struct(
        p["first"].cast("long").alias("first"), F.lit(label).alias("label")))


def scan(documents: DataFrame) -> DataFrame:
    """Scan every text of ``doc_id, text``; one stored row per row, with
    ``row`` telling repeated ids apart, ``n_words``, the starts of the base
    phrases by label in ``base``, and ``found``, all detections."""
    lines = documents.select("doc_id", word_line(F.col("text")).alias("line"))
    gated = F.col("line").rlike(GATE)
    empty = F.array().cast("array<struct<first:int,last:int,label:string,priority:int,confidence:double>>")
    base = F.concat(*(_labelled(F.col("line"), phrase, label) for phrase, label in BASE_PHRASES.items()))
    none = F.array().cast("array<struct<first:bigint,label:string>>")
    return store(lines.select(
        "doc_id", F.greatest(_spaces(F.col("line")) - 1, F.lit(0)).cast("long").alias("n_words"),
        F.when(gated, base).otherwise(none).alias("base"),
        F.when(gated, detections(F.col("line"))).otherwise(empty).alias("found")
    ).withColumn("row", F.monotonically_increasing_id()), "license_scan")


def license_spans(scanned: DataFrame) -> DataFrame:
    """The detections that stand: ``row, doc_id, first, last`` (words from 0),
    ``label, priority, confidence``."""
    each = scanned.where(F.size("found") > 0).select("row", "doc_id", F.explode("found").alias("d")).select(
        "row", "doc_id", "d.*")
    before = (Window.partitionBy("row").orderBy("first", F.desc("last"), F.desc("priority"), "label")
              .rowsBetween(Window.unboundedPreceding, -1))
    levels = sorted({r[3] for r in rules()})
    reach = reduce(lambda other, p: F.when(F.col("priority") == p, F.max(
        F.when(F.col("priority") >= p, F.col("last"))).over(before)).otherwise(other), levels, F.lit(None))
    return (each.withColumn("reach", reach).where("reach is null or reach < last").drop("reach"))


def license_report(documents: DataFrame) -> DataFrame:
    """Licenses named in every text of ``doc_id, text``.

    Returns ``doc_id, n_words``; ``n_base, first_word, last_word`` of the base
    phrases (null without any); ``base_labels`` and ``labels``, distinct,
    sorted and comma-joined; ``score``, the highest confidence. Null and empty
    texts have no words. Repeated rows are scanned each; other columns are
    ignored; an empty table gives an empty result.
    """
    scanned = scan(documents)
    spans = license_spans(scanned).groupBy(F.col("row").alias("of")).agg(
        F.collect_set("label").alias("own"), F.max("confidence").alias("confidence"))
    starts, names = F.col("base.first"), F.array_distinct(F.col("base.label"))
    own = F.coalesce("own", F.array().cast("array<string>"))
    return scanned.join(spans, F.col("row") == F.col("of"), "left").select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(names), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(names, own)), ",").alias("labels"),
        F.greatest(F.coalesce("confidence", F.lit(0.0)), F.when(F.size("base") > 0, 0.7).otherwise(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in all documents."""
    return license_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
