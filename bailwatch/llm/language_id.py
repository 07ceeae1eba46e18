"""Language identification with language-bitmask n-gram filters.

One Bloom filter per language holds the n-grams usual in it. The filters share
their hash positions and are stored bit-sliced: each position has one bit per
language, so the bits common to an n-gram's positions name every language that
contains it. Counted over a text and corrected for the false positives each
filter is known to give, these bits decide the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bailwatch.llm.textbytes import mix, row_blocks, text_buffers
from bailwatch.session import ship_package

GRAM_BYTES = 4
UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 2000
"""Labelled documents of each language that the filters are fitted on, about."""
LEAST_SHARE = 1e-5
"""Share of a language's n-grams that one must have to be stored; so a filter
holds at most its inverse."""
LEAST_RATIO = 0.1
"""Share it must have of the n-gram's share in the language where it is most usual."""
POSITIONS = 1 << 20
HASHES = 2

_LETTERS = np.full(256, 0x20, dtype=np.uint64)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


def ngrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The n-grams of lower-cased texts, in blocks of rows: first row, last
    row (exclusive), n-grams as integers, and where each row's begin. Anything
    but letters counts as a space; n-grams starting with two are left out."""
    for first, last in row_blocks(text_buffers(texts)[1]):
        data, at = text_buffers(pc.utf8_lower(texts.slice(first, last - first)))
        letters = _LETTERS[data]
        if len(letters) < GRAM_BYTES:
            yield first, last, np.zeros(0, np.uint64), np.zeros(last - first + 1, np.int64)
            continue
        grams = np.zeros(len(letters) - GRAM_BYTES + 1, np.uint64)
        for i in range(GRAM_BYTES):
            grams |= letters[i:i + len(grams)] << np.uint64(8 * i)
        keep = (letters[:len(grams)] != 0x20) | (letters[1:len(grams) + 1] != 0x20)
        for i in range(1, GRAM_BYTES):  # none reaches into the next row
            inner = at[1:-1] - i
            keep[inner[(inner >= 0) & (inner < len(grams))]] = False
        kept = np.zeros(len(letters) + 1, np.int64)
        np.cumsum(keep, out=kept[1:len(grams) + 1])
        kept[len(grams) + 1:] = kept[len(grams)]
        yield first, last, grams[keep], kept[at]


def _positions(grams: np.ndarray) -> list[np.ndarray]:
    h = mix(grams)
    return [(h >> np.uint64(20 * i)) & np.uint64(POSITIONS - 1) for i in range(HASHES)]


@dataclass
class LanguageFilters:
    """``languages`` in code-point order; ``planes`` holds eight languages'
    bits per position each; ``false_positives`` the rate of each filter."""

    languages: list[str]
    planes: list[np.ndarray]
    false_positives: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(grams)
        planes = [np.zeros(POSITIONS, np.uint8) for _ in range(0, len(languages), 8)]
        rates = []
        for i, language in enumerate(languages):
            bit = np.uint8(1 << i % 8)
            for at in _positions(grams[language]):
                planes[i // 8][at] |= bit
            rates.append((np.count_nonzero(planes[i // 8] & bit) / POSITIONS) ** HASHES)
        return cls(languages, planes, np.array(rates))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text (row) and language (column), the share of the text's
        n-grams that the language contains, false positives taken off."""
        out = np.zeros((len(texts), len(self.languages)))
        for first, last, grams, at in ngrams(texts):
            positions = _positions(grams)
            total = np.maximum(np.diff(at), 1)
            for p, plane in enumerate(self.planes):
                found = plane[positions[0]]
                for more in positions[1:]:
                    found = found & plane[more]
                for i in range(8 * p, min(8 * p + 8, len(self.languages))):
                    hits = np.zeros(len(found) + 1, np.int64)
                    np.cumsum((found >> np.uint8(i % 8)) & np.uint8(1), out=hits[1:])
                    out[first:last, i] = np.diff(hits[at]) / total
        return np.clip((out - self.false_positives) / (1 - self.false_positives), 0, 1)


def learn_filters(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Fit the filters on ``doc_id, lang, text`` rows with a language.

    Texts are sampled by a hash of their id, about ``sample_per_language`` of
    each language. What reaches the driver is bounded by ``LEAST_SHARE``.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilters.of({})
    rate = F.element_at(F.create_map(*(F.lit(x) for lang, n in sorted(counts.items())
                                       for x in (lang, min(1.0, sample_per_language / n)))), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) < rate * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang")
            for language in languages.unique().to_pylist():
                texts = batch.column("text").filter(pc.equal(languages, language))
                for _, _, found, _ in ngrams(texts):
                    grams, n = np.unique(found, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"])

    grams = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = grams.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    most = shares.groupBy("gram").agg(F.max("share").alias("most"))
    usual = (shares.join(most, "gram")
             .where((F.col("share") >= LEAST_SHARE) & (F.col("share") >= LEAST_RATIO * F.col("most")))
             .groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect())
    found = {r["lang"]: np.array(r["grams"], np.int64).astype(np.uint64) for r in usual}
    return LanguageFilters.of({lang: found.get(lang, np.zeros(0, np.uint64)) for lang in counts})


def _readable() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``documents`` with ``lang_pred`` and its ``score`` from 0 to 1.

    A null text and one without a letter get ``und`` and score 0, and so does
    every text if no language was learned. Ties go to the first language in
    code-point order; each row is judged alone.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        shares = filters.shares(texts)
        best = shares.argmax(axis=1) if len(texts) else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(np.array(filters.languages, object)[best], pa.string()),
             pa.array(shares[np.arange(len(best)), best])], ["lang_pred", "score"])

    if not filters.languages:
        return documents.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    found = documents.withColumn("_found", predict("text"))
    return found.withColumns({
        "lang_pred": F.when(_readable(), F.col("_found.lang_pred")).otherwise(UNKNOWN),
        "score": F.when(_readable(), F.col("_found.score")).otherwise(0.0)}).drop("_found")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a fifth of them, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Predict the language of each document, learned from the others' ``lang``.

    Returns ``doc_id, held_out, lang_pred, score``. Other columns are ignored;
    repeated rows give repeated results; an empty table gives an empty result.
    """
    filters = learn_filters(documents.where(~held_out()))
    return identify(documents.select("doc_id", "text", held_out().alias("held_out")), filters).drop("text")


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents written in some language; those without any letter go.

    The languages are learned from the documents that name theirs. If none
    does, every text with a letter stays. Repeated rows stay or go together,
    all columns are kept, and an empty table stays empty.
    """
    filters = learn_filters(documents)
    rows = documents.select(F.struct("*").alias("row"), "text")
    if not filters.languages:
        return rows.where(_readable()).select("row.*")
    return identify(rows, filters).where(F.col("lang_pred") != UNKNOWN).select("row.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
