"""Grouping spelling variants: words one letter apart, found in a trie of all words.

The vocabulary is kept as a table of trie edges, one row per (node, letter),
where a node is the beginning it stands for. A search is a row too: (word,
position, node, edits). Level by level, all searches are joined with the edges
below their nodes; a search that ends on a word with one edit has found a
neighbour. Searches that can no longer reach a word find no edge and disappear.

Near the root every letter has an edge, so an edit there would open dozens of
searches. Words are therefore entered twice, forwards and backwards, and edited
in their second half only, where a node has few edges. An edit in the first
half of a word lies in the second half of its reverse.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from bailwatch.session import discard, ship_package, store

RUN = re.compile("[A-Za-zÀ-ÿ]+")
SLIP_RATE = 97
LEAST_LETTERS = 5
LEAST_COUNT = 3
TRIE_LETTERS = 40
"""Longest word kept in the trie, whose edges spell each beginning out. Longer
words are compared by hashes of what is left of them without one letter."""
WORDS_AT_ONCE = 200_000
"""Different words that a task counts before it passes them on."""

_FORWARDS, _BACKWARDS = ">", "<"


def words_of(doc_id: int | None, text: str) -> Counter[str]:
    """The longer words of a text with A-Z lower-cased, as a hasty typist leaves them:
    in about one of 97 cases, drawn from the document and the word, one letter
    is missing."""
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    runs = Counter(RUN.findall(text.encode().lower().decode()))  # bytes lower-case A-Z alone
    words: Counter[str] = Counter()
    for word, n in runs.items():
        if len(word) < LEAST_LETTERS:
            continue
        draw = zlib.crc32(word.encode(), start)
        if draw % SLIP_RATE == 0:
            at = draw % len(word)
            word = word[:at] + word[at + 1:]
        words[word] += n  # typed once, so a shortened word is not shortened again
    return words


def vocabulary(documents: DataFrame) -> DataFrame:
    """The words of all texts that are long and frequent enough, with their count ``n``."""
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            rows = [(word, n) for word, n in found.items() if len(word) >= LEAST_LETTERS]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.string()),
                                               pa.array([n for _, n in rows], pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(2))):
                found.update(words_of(doc_id, text))
                if len(found) > WORDS_AT_ONCE:
                    yield counted()
        yield counted()

    words = documents.where("text is not null").select("doc_id", "text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def trie_paths(words: DataFrame) -> DataFrame:
    """Each word as the two paths that lead to it, and where its second half begins."""
    paths = F.array(F.concat(F.lit(_FORWARDS), "word"), F.concat(F.lit(_BACKWARDS), F.reverse("word")))
    return words.select(F.explode(paths).alias("path")).select(
        "path", F.floor((F.length("path") + 1) / 2).cast("int").alias("half"))


def trie_edges(paths: DataFrame) -> DataFrame:
    """The edges of the trie: ``level`` (letters of the node), ``node``,
    ``letter``, and whether a word ``ends`` there. Edges before the second half
    of every word below them are left out, as no search uses them."""
    steps = paths.select("path", F.explode(F.sequence("half", F.length("path") - 1)).alias("level"))
    return steps.groupBy("level", F.expr("left(path, level)").alias("node"),
                         F.expr("substring(path, level + 1, 1)").alias("letter")).agg(
        F.max(F.length("path") == F.col("level") + 1).alias("ends"))


def _advance(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """All searches moved down one level of the trie."""
    here, after = F.expr("substring(path, position + 1, 1)"), F.expr("substring(path, position + 2, 1)")
    fresh = F.col("edits") == 0

    def move(letter: Column, moved: int, edits: Column | int) -> Column:
        edits = F.lit(edits) if isinstance(edits, int) else edits
        return F.struct(letter.alias("letter"), (F.col("position") + moved).alias("position"), edits.alias("edits"))

    # the letter as written, or left out; of equal letters in a row the last one stands for all
    wanted = F.array_compact(F.array(move(here, 1, F.col("edits")),
                                     F.when(fresh & (here != after) & (after != ""), move(after, 2, 1))))
    straight = frontier.select("path", "node", F.explode(wanted).alias("to")).select("path", "node", "to.*").join(
        edges, ["node", "letter"])
    # or another in its place; the word with the smaller letter finds the pair
    replaced = frontier.where(fresh).withColumn("here", here).join(edges, "node").where("letter > here").withColumns(
        {"position": F.col("position") + 1, "edits": F.lit(1)})
    columns = ["path", F.concat("node", "letter").alias("node"), "position", "edits",
               # a word ends here and one edit is made, or one letter is left, to be left out
               (F.col("ends") & (F.length("path") == F.col("position") + 1 - F.col("edits"))).alias("done")]
    return straight.select(*columns).unionByName(replaced.select(*columns)).where(
        F.col("done") | (F.col("position") < F.length("path")))


def trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``(word, other)`` of words one edit apart, each pair at least once."""
    paths = store(trie_paths(words), "trie_paths")
    edges = store(trie_edges(paths).sortWithinPartitions("level"), "trie_edges")
    span = edges.agg(F.min("level"), F.max("level")).first()
    levels = []
    for level in range(span[0], span[1] + 1) if span[0] is not None else ():
        entering = paths.where(F.col("half") == level).select(
            "path", F.expr("left(path, half)").alias("node"), F.col("half").alias("position"), F.lit(0).alias("edits"))
        if levels:
            entering = entering.unionByName(levels[-1].where(F.col("position") < F.length("path")).drop("done"))
        below = edges.where(F.col("level") == level).drop("level")
        levels.append(store(_advance(entering, below), "trie_frontier"))
    if not levels:
        return words.select("word", F.col("word").alias("other")).limit(0)

    def plain(path: str) -> Column:
        letters = F.expr(f"substring({path}, 2)")
        return F.when(F.col(path).startswith(_FORWARDS), letters).otherwise(F.reverse(letters))

    found = reduce(DataFrame.unionByName, (x.where("done") for x in levels))
    pairs = store(found.select(plain("path").alias("word"), plain("node").alias("other")), "trie_pairs")
    for table in (paths, edges, *levels):
        discard(table)
    return pairs


@F.pandas_udf(ArrayType(LongType()))
def hashes_without_one(words: pd.Series) -> pd.Series:
    """For each place of a word, a hash of the word without the letter there;
    last, the hash of the whole word. Takes time in proportion to the word."""
    base = 0x9E3779B97F4A7C15
    inverse = np.uint64(pow(base, -1, 2**64))

    def hashes(word: str) -> np.ndarray:
        letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        powers = np.full(len(letters), base, np.uint64)
        upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * np.multiply.accumulate(powers))])
        without = upto[:-1] + (upto[-1] - upto[1:]) * inverse
        return np.append(without, upto[-1]).astype(np.int64)

    return words.map(hashes)


def long_neighbours(words: DataFrame, trie_letters: int = TRIE_LETTERS) -> DataFrame:
    """Pairs one edit apart of which at least one word is too long for the trie."""
    ship_package(words.sparkSession)
    # numbered, since a word would be copied for each of its places
    numbered = store(words.where(F.length("word") >= trie_letters).select(
        F.monotonically_increasing_id().alias("id"), "word", F.length("word").alias("letters")), "long_words")
    hashed = numbered.select("id", "letters", F.posexplode(hashes_without_one("word")).alias("place", "hash"))
    whole = F.col("place") == F.col("letters")
    parts = hashed.where(~whole & (F.col("letters") > trie_letters))
    same = parts.select(F.col("id").alias("other_id"), "place", "hash")
    # what is left around one place is shared only by words that differ there
    replaced = parts.join(same, ["hash", "place"]).where("id < other_id").select("id", "other_id", "place")
    shorter = parts.join(hashed.where(whole).select(F.col("id").alias("other_id"), "hash"), "hash")
    pairs = replaced.unionByName(shorter.select("id", "other_id", "place")).groupBy("id", "other_id").agg(
        F.min("place").alias("place"))
    both = pairs.join(numbered.select("id", "word"), "id").join(
        numbered.select(F.col("id").alias("other_id"), F.col("word").alias("other")), "other_id")
    rest = "substring(word, place + 2) = substring(other, place + 2 + length(other) - length(word))"
    return both.where("left(word, place) = left(other, place)").where(rest).select("word", "other")


def neighbours(words: DataFrame, trie_letters: int = TRIE_LETTERS) -> DataFrame:
    """All pairs ``(word, other)`` of ``words`` that differ by exactly one
    inserted, deleted or replaced letter, in both directions, each once."""
    short = trie_neighbours(words.where(F.length("word") <= trie_letters))
    pairs = short.unionByName(long_neighbours(words, trie_letters))
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other"))).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each ``(word, form)``: where following forms ends.

    Each round doubles the steps that a word has taken. A form is at least
    twice as frequent as its word, so few rounds suffice and none goes in circles.
    """
    at = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = at.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = store(at.join(ahead, "root", "left"), "spelling_roots")
        at = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            return at


def spelling_variants(documents: DataFrame, trie_letters: int = TRIE_LETTERS) -> DataFrame:
    """The words of ``documents`` (``doc_id, text``) and the usual form of each.

    Returns ``word, form, root, n, n_near, form_n``. A word's form is its most
    frequent neighbour, if that is at least twice as frequent; of equally
    frequent ones the first in code-point order. ``root`` is where following
    forms ends, the word itself if it has none. A null text has no words, a
    null id counts as empty text, repeated rows count each time, other columns
    are ignored, and an empty table gives an empty result.
    """
    words = store(vocabulary(documents), "vocabulary")
    counted = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min_by(F.struct(F.col("other").alias("form"), F.col("other_n").alias("form_n")),
                    F.struct(-F.col("other_n"), "other"))
    near = store(neighbours(words, trie_letters).join(counted, "other").groupBy("word").agg(
        F.count("*").alias("n_near"), best.alias("best")), "spelling_neighbours")
    usual = F.col("best.form_n") >= 2 * F.col("n")
    table = store(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, F.col("best.form_n")).alias("form_n")),
        "spelling_forms")
    roots = follow_forms(table.where("form is not null"))
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual form of every frequent word in all documents."""
    return spelling_variants(spark.read.parquet(f"{tables_dir}/documents.parquet"))
