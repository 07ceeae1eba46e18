"""Packing documents into training sequences of several permitted lengths.

Best-fit decreasing over bins of variable capacity: pieces go, longest first,
into the open bin they fill best, whatever its capacity. When none has room, a
new bin opens with the capacity that costs least per token it can expect to
hold. Attention makes a sequence's cost grow faster than its length, so a short
one is cheaper as long as the pieces still to come can fill it. At the end every
bin shrinks to the smallest permitted capacity that holds its contents.

Bins never span shards: pieces are spread over shards of a few thousand by a
hash, enough for a close packing, and the shards are packed in parallel.

Lengths are tokens of the vocabulary the model is trained with, so a sequence
fits the model's context whatever the language of its texts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bailwatch.llm.token_counts import count_tokens, default_vocabulary
from bailwatch.session import ship_package, store

CAPACITIES = (512, 1024, 2048, 4096)
SEQUENCE_COST = 64
ATTENTION_LENGTH = 8192
"""Length at which attention costs as much as all other work on a token."""
SHARD_PIECES = 1500


def sequence_cost(capacity: int | np.ndarray) -> float | np.ndarray:
    """What a sequence of ``capacity`` tokens costs, in tokens without attention."""
    return SEQUENCE_COST + capacity + capacity * capacity / ATTENTION_LENGTH


def pack_lengths(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces of the given positive lengths, none above the largest capacity.

    Returns per piece its bin (numbered from 0), the place in the bin at which
    it starts, and the final capacity of that bin.
    """
    sizes = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    ascending = [int(lengths[i]) for i in reversed(order)]
    upto = np.concatenate([[0], np.cumsum(ascending)]).tolist()
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    room: list[tuple[int, int]] = []  # (free tokens, bin), ascending, where the shortest piece still fits
    open_room = 0
    for done, i in enumerate(order, 1):
        n = int(lengths[i])

        def cost_per_token(capacity: int) -> float:
            # those still to come that fit beside this one, less what open bins will take
            fitting = upto[min(bisect_right(ascending, capacity - n), len(order) - done)]
            return sequence_cost(capacity) / (n + min(capacity - n, max(fitting - open_room, 0)))

        at = bisect_left(room, (n, -1))
        if at < len(room):
            free, b = room.pop(at)
            open_room -= free
        else:
            free = min((c for c in sizes if c >= n), key=cost_per_token)
            b = len(used)
            used.append(0)
        bins[i], offsets[i] = b, used[b]
        used[b] += n
        if free - n >= ascending[0]:
            insort(room, (free - n, b))
            open_room += free - n
    final = np.array([sizes[bisect_left(sizes, u)] for u in used], np.int64)
    return bins, offsets, final[bins] if len(used) else bins


def pack_documents(documents: DataFrame, capacities: Sequence[int] = CAPACITIES,
                   shard_pieces: int = SHARD_PIECES, vocabulary: str | None = None) -> DataFrame:
    """Pack every document of ``doc_id, text``, measured in tokens.

    Tokens are those of the ``vocabulary`` file, by default the one that
    ``default_vocabulary`` names; every executor must find it at that path. A
    document longer than the largest capacity is cut between tokens. Returns a
    row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its first token in
    the document), ``length``, ``sequence_id``, ``position`` (its first token in
    the sequence) and ``capacity`` of the sequence. A document without tokens
    (null or empty text) has one row of length 0 in no sequence. Repeated rows
    are packed each; other columns are ignored; an empty table gives an empty
    result.
    """
    ship_package(documents.sparkSession)
    largest = max(capacities)
    sized = count_tokens(documents, vocabulary or default_vocabulary()).select("doc_id", "n_tokens")
    pieces = sized.select(
        "doc_id", "n_tokens", F.explode(F.sequence(
            F.lit(0).cast("long"), F.greatest(F.floor((F.col("n_tokens") - 1) / largest), F.lit(0)))).alias("piece"))
    pieces = store(pieces.select(
        "doc_id", "piece", (F.col("piece") * largest).alias("start"),
        F.least(F.lit(largest), F.col("n_tokens") - F.col("piece") * largest).cast("long").alias("length")), "pieces")
    shards = max(1, -(-pieces.count() // shard_pieces))
    # a repeated document's pieces spread too: the row's place in the stored files tells them apart
    filled = pieces.where("length > 0").withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(shards)))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        bins, position, capacity = pack_lengths(shard["length"].tolist(), capacities)
        return shard.assign(sequence_id=shard["shard"] * (1 << 24) + bins, position=position,
                            capacity=capacity).drop(columns="shard")

    packed = filled.groupBy("shard").applyInPandas(
        pack, "doc_id long, piece long, start long, length long, sequence_id long, position long, capacity long")
    none = F.lit(None).cast("long")
    return packed.unionByName(pieces.where("length = 0").withColumns(
        {"sequence_id": none, "position": none, "capacity": none}))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
