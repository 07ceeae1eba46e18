"""Secrets in texts: passwords, keys and tokens that must not be trained on.

All rules are compiled into one automaton (see :mod:`bailwatch.llm.automaton`),
which reads each text once. Where it reports the end of a match, the beginning
is found backwards and the length is checked.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bailwatch.llm.automaton import END_OF_TEXT, Automaton, Pattern, StartFinder
from bailwatch.llm.textbytes import row_blocks, text_buffers
from bailwatch.session import ship_package


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Its last group, or else the whole match, has at least
    ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)?PRIVATE\x20KEY-----"),
    Rule("repository", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]+", 24),
)

SPANS = "array<struct<kind: string, start: int, end: int>>"


class SecretScanner:
    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = rules
        patterns = [Pattern(r.pattern, r.any_case) for r in rules]
        self.automaton = Automaton(patterns)
        self.starts = [StartFinder(p) for p in patterns]
        self.exact = [re.compile(r.pattern.encode(), re.IGNORECASE if r.any_case else 0) for r in rules]

    def scan(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """For each text its secrets as (start, number of the rule, end), in
        order, counted in code points."""
        data, offsets = text_buffers(texts)
        found: list[list[tuple[int, int, int]]] = []
        for first, last in row_blocks(offsets):
            rows = offsets[first:last + 1] - offsets[first]
            block = np.insert(data[offsets[first]:offsets[last]], rows[1:], END_OF_TEXT)
            found += self._scan_block(block, rows + np.arange(len(rows)))
        return found

    def _scan_block(self, block: np.ndarray, rows: np.ndarray) -> list[list[tuple[int, int, int]]]:
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(rows) - 1)]
        raw = block.tobytes()
        free_from = [0] * len(self.rules)
        for end, kinds in self.automaton.match_ends(block):
            row = int(np.searchsorted(rows, end, side="right")) - 1
            for kind, rule in enumerate(self.rules):
                if not kinds >> kind & 1:
                    continue
                start = self.starts[kind](raw, max(int(rows[row]), free_from[kind]), end)
                free_from[kind] = end  # matches of one kind don't overlap, too short ones included
                match = self.exact[kind].fullmatch(raw, start, end)
                if match and len(match[match.lastindex or 0] if rule.least else b"") >= rule.least:
                    found[row].append((start, kind, end))
        for row, spans in enumerate(found):
            if spans:
                letters = np.concatenate([[0], np.cumsum(block[rows[row]:rows[row + 1]] & 0xC0 != 0x80)])
                found[row] = sorted((int(letters[a - rows[row]]), kind, int(letters[b - rows[row]])) for a, kind, b in spans)
        return found


def with_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                 into: str = "secrets") -> DataFrame:
    """``documents`` with the secrets of each text in the column ``into``: their
    kind, start and end (exclusive) in code points, by start, then in the order
    of ``rules``. Secrets of one kind never overlap. A null or empty text has
    none; each row is judged alone, and all its columns stay.
    """
    ship_package(documents.sparkSession)
    scanner = SecretScanner(rules)

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        found = scanner.scan(texts)
        spans = [span for row in found for span in row]
        columns = [pa.array([rules[kind].kind for _, kind, _ in spans], pa.string()),
                   pa.array([start for start, _, _ in spans], pa.int32()), pa.array([end for _, _, end in spans], pa.int32())]
        sizes = np.concatenate([[0], np.cumsum([len(row) for row in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(sizes), pa.StructArray.from_arrays(columns, ["kind", "start", "end"]))

    return documents.withColumn(into, find(F.col(text)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """The secrets of each document of ``doc_id, text``.

    Returns ``doc_id``, how many there are of each basic kind, a checksum of
    those, and the ``spans`` of all kinds. Repeated rows give repeated results;
    an empty table gives an empty result.
    """
    kinds = [r.kind for r in BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    counts = [F.size(F.array_remove(F.transform("secrets", lambda s: s["kind"] == kind), False)).cast("long").alias(
        f"n_{kind}") for kind in kinds]
    return with_secrets(documents.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return secret_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
