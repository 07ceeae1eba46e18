"""Token counts of a byte-pair vocabulary, without making the tokens.

Texts are split into pretokens as the vocabulary's own rule does. In each, the
adjacent pair with the lowest merge rank is merged until none is left. Every
merge removes one symbol, so the count is the number of bytes less the number of
merges.

Each distinct pretoken of a block of texts is counted once, and all of them
together: they stand in a table by their number of symbols, and one pass over
the table merges one pair in each. In a pretoken of many thousand bytes a heap
holds the candidate pairs and a linked list the symbols, which takes n log n steps.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bailwatch.llm.textbytes import row_blocks, text_buffers
from bailwatch.session import ship_package

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
BLOCK_BYTES = 1 << 21
"""Bytes of text whose pretokens are counted together."""
LONG_PRETOKEN = 64

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Of every code point, whether it is a letter, number, white space or other sign."""
    every = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(every), _OTHER, np.uint8)
    for kind, run in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for found in regex.finditer(run, every):
            kinds[found.start():found.end()] = kind
    return kinds


def pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pretokens of texts begin, in bytes of ``data``.

    Byte-level vocabularies split text by the rule ``'s|'t|'re|'ve|'m|'ll|'d|
    ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``: contractions, then runs of
    letters, of numbers and of other signs with one leading space, then white space.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(codes)
    at = np.arange(n) if n == len(data) else np.flatnonzero((data & 0xC0) != 0x80)
    text_start = np.zeros(n + 3, bool)
    text_start[np.searchsorted(at, offsets)] = True
    kinds = _kinds()[codes]
    starts = text_start.copy()
    starts[1:n] |= kinds[1:] != kinds[:-1]
    space = kinds == _SPACE
    # the last white space before a run stands alone, or in the run if it is a space
    last = space[:-1] & ~space[1:] & ~text_start[1:n]
    starts[:n - 1] |= last
    starts[1:n] &= ~(last & (codes[:-1] == ord(" ")))

    quotes = np.flatnonzero((codes == ord("'")) & starts[:n])
    following = np.concatenate([codes, np.zeros(2, np.uint32)])
    one, two = following[quotes + 1], following[quotes + 2]
    same_text = ~text_start[quotes + 1]
    short = same_text & np.isin(one, [ord(c) for c in "stmd"])
    long = same_text & ~text_start[quotes + 2] & (
        (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l"))))
    starts[quotes[short | long] + 1] = False
    starts[quotes[short] + 2] = True
    starts[quotes[long] + 3] = True
    return at[starts[:n]]


def _byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable
    Latin-1 characters for themselves, the others for 256 and up in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(moved)) for b in range(256)]


class TokenCounter:
    """Counts tokens under the vocabulary in a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        byte_of = {letter: b for b, letter in enumerate(_byte_letters())}
        ids: dict[bytes, int] = {bytes([b]): b for b in range(256)}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (bytes(byte_of[c] for c in side)
                           for side in (pair.split(" ") if isinstance(pair, str) else pair))
            made = ids.setdefault(left + right, len(ids))
            self.merges.setdefault((ids[left], ids[right]), (rank, made))
        special = [t["content"] for t in spec.get("added_tokens", ())]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.special_strings = special

        # the merges once more as arrays: by pair, and what each rank makes
        self.no_merge = len(model["merges"])
        found = sorted((left << 32 | right, rank, made) for (left, right), (rank, made) in self.merges.items())
        self.pairs = np.array([f[0] for f in found] + [1 << 62], np.int64)
        self.ranks = np.array([f[1] for f in found] + [self.no_merge], np.int32)
        self.made = np.zeros(self.no_merge, np.int32)
        self.made[self.ranks[:-1]] = [f[2] for f in found]
        byte = np.arange(256)
        self.byte_ranks = self._rank(np.repeat(byte, 256), np.tile(byte, 256))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, ``no_merge`` if they have none."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], np.int32(self.no_merge))

    def count_pretoken(self, pretoken: bytes) -> int:
        """Bytes of ``pretoken`` less the merges that apply to it."""
        symbols = list(pretoken)
        n, merges = len(symbols), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*found, i, symbols[i], symbols[i + 1]) for i in range(n - 1)
                if (found := merges.get((symbols[i], symbols[i + 1])))]
        heapify(heap)
        count = n
        while heap:
            _, made, i, left, right = heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = made, -1
            count -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((made, symbols[k])):
                    heappush(heap, (*found, i, made, symbols[k]))
            h = before[i]
            if h >= 0 and (found := merges.get((symbols[h], made))):
                heappush(heap, (*found, h, symbols[h], made))
        return count

    def count_pretokens(self, pretokens: pa.BinaryArray) -> np.ndarray:
        """``count_pretoken`` of each, none of them empty."""
        data, offsets = (np.frombuffer(b, t) for b, t in zip(pretokens.buffers()[:0:-1], (np.uint8, np.int32)))
        offsets = offsets[pretokens.offset:pretokens.offset + len(pretokens) + 1]
        sizes = np.diff(offsets)
        counts = np.ones(len(sizes), np.int64)
        for i in np.flatnonzero(sizes > LONG_PRETOKEN):
            counts[i] = self.count_pretoken(data[offsets[i]:offsets[i + 1]].tobytes())
        by_size = np.argsort(sizes, kind="stable")
        edges = np.searchsorted(sizes[by_size], np.arange(LONG_PRETOKEN + 2))
        # those with as many symbols as the table has columns; each pass merges one pair in every row
        rows, symbols, ranks = np.zeros(0, np.int64), np.zeros((0, LONG_PRETOKEN), np.int32), np.zeros((0, LONG_PRETOKEN - 1), np.int32)
        for width in range(LONG_PRETOKEN, 1, -1):
            if edges[width] < edges[width + 1]:
                more = by_size[edges[width]:edges[width + 1]]
                letters = data[offsets[more][:, None] + np.arange(width)].astype(np.int32)
                rows, symbols = np.concatenate([rows, more]), np.concatenate([symbols, letters])
                ranks = np.concatenate([ranks, self.byte_ranks[letters[:, :-1] << 8 | letters[:, 1:]]])
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            merging = best < self.no_merge
            counts[rows[~merging]] = width
            rows, symbols, ranks, at, best = (x[merging] for x in (rows, symbols, ranks, at, best))
            each = np.arange(len(rows))
            symbols[each, at] = self.made[best]
            symbols = symbols[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            i = each[at > 0]
            ranks[i, at[i] - 1] = self._rank(symbols[i, at[i] - 1], symbols[i, at[i]])
            i = each[at < width - 2]
            ranks[i, at[i]] = self._rank(symbols[i, at[i]], symbols[i, at[i] + 1])
        return counts

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        data, offsets = text_buffers(texts)
        counts = np.zeros(len(offsets) - 1, np.int64)
        for first, last in row_blocks(offsets, BLOCK_BYTES):
            part, at = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            if not len(part):
                continue
            starts = pretoken_starts(part, at)
            edges = np.append(starts, len(part)).astype(np.int32)
            pretokens = pa.Array.from_buffers(
                pa.binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(part)]).dictionary_encode()
            total = np.zeros(len(starts) + 1, np.int64)
            np.cumsum(self.count_pretokens(pretokens.dictionary)[pretokens.indices.to_numpy()], out=total[1:])
            counts[first:last] = np.diff(total[np.searchsorted(starts, at)])
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a special token's string in it is one token."""
        marked = np.zeros(len(texts), bool)
        for string in self.special_strings:
            marked |= pc.match_substring(texts, string).fill_null(False).to_numpy(zero_copy_only=False)
        if not marked.any():
            return self._count_plain(texts)
        counts = self._count_plain(pc.if_else(pa.array(marked), None, texts))
        parts = [self.special.split(text) for text in texts.filter(pa.array(marked)).to_pylist()]
        sizes = np.array([len(p) for p in parts])
        plain = self._count_plain(pa.array([part for p in parts for part in p], pa.string()))
        counts[marked] = np.add.reduceat(plain, np.cumsum(sizes) - sizes) + sizes - 1
        return counts


_COUNTERS: dict[str, TokenCounter] = {}


def _counter(path: str) -> TokenCounter:
    if path not in _COUNTERS:
        _COUNTERS[path] = TokenCounter(path)
    return _COUNTERS[path]


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def count_tokens(documents: DataFrame, vocabulary: str, token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every text of ``doc_id, text`` under the vocabulary file,
    which every executor must find at that path.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.
    Null and empty texts have none; repeated rows are counted each; other
    columns are ignored; an empty table gives an empty result.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(vocabulary).count(texts), pa.int64())

    return documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens("text").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > token_limit)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents; the vocabulary lies in TOKENIZER_DIR
    unless a path is given."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary or default_vocabulary())
