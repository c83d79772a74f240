"""Count integer keys over a corpus and look them up again, without a row per occurrence and without a broadcast.

Documents are dealt into blocks of even size and keys into as many shards. A block sends each shard one parcel with
its distinct keys and their counts, and gets those keys back with their values. However frequent a key is, it makes
the trip once per block, and a shard receives about as much as one block sends.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, pmod, xxhash64

from salecast.llm import arrays

BLOCK_BYTES = 32 << 20
MIN_BLOCK_BYTES = 256 << 10
SKEW_THRESHOLD = 0.25
SHARD_PRIME = 1_000_000_007

# Turns texts into their keys, with bounds.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TextBlocks:
    """``rows`` of ``(doc_id, held_out, text, block)``, partitioned into ``count`` blocks."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> TextBlocks:
        """Deal out rows by a hash of id and text, so that a retried task fills the same blocks.

        If the repeats of some row would crowd their block, repeats go round the blocks instead.
        """
        draw = xxhash64("doc_id", "text")
        weight = coalesce(octet_length("text"), lit(0)) + arrays.ROW_BYTES
        piles = rows.groupBy(draw).agg(
            F.sum(weight).alias("size"), F.max(weight).alias("one")
        )
        size, repeated = piles.selectExpr(
            "coalesce(sum(size), 1)", "coalesce(max(size - one), 0)"
        ).first()
        for_all_cores = min(
            rows.sparkSession.sparkContext.defaultParallelism, size // MIN_BLOCK_BYTES
        )
        count = max(math.ceil(size / block_bytes), for_all_cores)
        rows = rows.withColumn("block", pmod(draw, lit(count)).cast("int"))
        if repeated > SKEW_THRESHOLD * block_bytes:
            return cls(_spread_duplicates(rows, count), count)
        return cls(rows.repartitionById(count, "block"), count)

    def parcels(self, make_keys: KeyExtractor) -> DataFrame:
        """Each block's distinct keys by shard, with how often they occur in the texts that are not held out."""
        n_shards = self.count

        def send(block: pa.Table) -> pa.Table:
            keys, counts = _sum_by_key(
                *map(np.concatenate, zip(*_count_keys_per_slice(block, make_keys)))
            )
            shards = keys % SHARD_PRIME % n_shards
            order = shards.argsort(kind="stable")
            bounds = arrays.run_bounds(shards[order])
            return pa.table(
                {
                    "sender": pa.repeat(block["block"][0], len(bounds) - 1),
                    "shard": shards[order][bounds[:-1]].astype(np.int32),
                    "keys": [
                        _byte_shuffle(np.diff(part, prepend=0))
                        for part in np.split(keys[order], bounds[1:-1])
                    ],
                    "counts": [
                        _byte_shuffle(part)
                        for part in np.split(counts[order], bounds[1:-1])
                    ],
                }
            )

        sent = self.rows.groupBy("block").applyInArrow(
            send, "sender int, shard int, keys binary, counts binary"
        )
        return sent.repartitionById(n_shards, "shard")

    @staticmethod
    def totals(parcels: DataFrame) -> DataFrame:
        """``(key, n)`` for every key of the corpus; ``n`` is 0 if only held-out texts have it."""

        def add_up(shard: pa.Table) -> pa.Table:
            counts = np.concatenate(
                [_byte_unshuffle(raw, np.int64) for raw in shard["counts"].to_pylist()]
            )
            return pa.table(
                list(_sum_by_key(np.concatenate(_decode_delta_keys(shard)), counts)),
                ["key", "n"],
            )

        return parcels.groupBy("shard").applyInArrow(add_up, "key long, n long")

    def answers(self, parcels: DataFrame, values: DataFrame, topic: str) -> DataFrame:
        """``(sender, keys, values, topic)``: the reply to each parcel, from a ``(key, value)`` row for each key."""

        def reply(shard: pa.Table, known: pa.Table) -> pa.Table:
            index = pd.Index(known["key"].to_numpy())
            found = known["value"].to_numpy()
            replies = [
                _byte_shuffle(found[index.get_indexer(keys)])
                for keys in _decode_delta_keys(shard)
            ]
            return pa.table(
                {"sender": shard["sender"], "keys": shard["keys"], "values": replies}
            )

        home = (pmod("key", lit(SHARD_PRIME)) % self.count).cast("int")
        values = values.select("key", col("value").cast("double"), home.alias("home"))
        shards = parcels.groupBy("shard").cogroup(
            values.repartitionById(self.count, "home").groupBy("home")
        )
        return shards.applyInArrow(
            reply, "sender int, keys binary, values binary"
        ).withColumn("topic", lit(topic))


def lookup_block_values(
    block: pa.Table, answers: pa.Table, topic: str, make_keys: KeyExtractor
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of a block's texts, the value of every key in them, with bounds."""
    replies = answers.filter(pc.field("topic") == topic)
    index = pd.Index(np.concatenate(_decode_delta_keys(replies)))
    values = np.concatenate(
        [_byte_unshuffle(raw, np.float64) for raw in replies["values"].to_pylist()]
    )
    for batch in arrays.slice_batches(block.to_batches()):
        keys, bounds = make_keys(batch["text"])
        yield values[index.get_indexer(keys)], bounds


def _spread_duplicates(rows: DataFrame, n_blocks: int) -> DataFrame:
    """The same rows partitioned by ``block``, with each repeat of a row one block further on than the last.

    Repeats are counted before the shuffle and written out after it, so a row travels at most once to each block.
    """
    shares = rows.groupBy(*rows.columns).count()
    shares = shares.selectExpr(
        "*", f"explode(sequence(0, least(count, {n_blocks}) - 1)) AS turn"
    )
    shares = shares.withColumn(
        "block", expr(f"int((block + turn) % {n_blocks})")
    ).repartitionById(n_blocks, "block")
    return shares.selectExpr(
        "*", f"explode(sequence(turn, count - 1, {n_blocks}))"
    ).select(*rows.columns)


def _count_keys_per_slice(
    block: pa.Table, make_keys: KeyExtractor
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for held_out in (False, True):
        for batch in arrays.slice_batches(
            block.filter(pc.field("held_out") == held_out).to_batches()
        ):
            keys = make_keys(batch["text"])[0]
            keys.sort()
            bounds = arrays.run_bounds(keys)
            yield keys[bounds[:-1]], np.diff(bounds) * (not held_out)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = keys.argsort()
    keys = keys[order]
    starts = arrays.run_bounds(keys)[:-1]
    return keys[starts], np.add.reduceat(counts[order], starts)


def _decode_delta_keys(parcels: pa.Table) -> list[np.ndarray]:
    return [
        _byte_unshuffle(raw, np.int64).cumsum() for raw in parcels["keys"].to_pylist()
    ]


def _byte_shuffle(numbers: np.ndarray) -> bytes:
    """Eight-byte numbers with all first bytes first, and so on, which the shuffle's compression shrinks well."""
    return numbers.view(np.uint8).reshape(-1, 8).tobytes("F")


def _byte_unshuffle(raw: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(8, -1).ravel("F").view(dtype)
