"""Pack documents into fixed-length training sequences, splitting only documents that exceed the sequence length."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from salecast.errors import SetupError
from salecast.llm import arrays
from salecast.llm.bin_completion import pack_lengths
from salecast.llm.tokens import TokenEncoder
from salecast.runtime import broadcast_if_small, materialize

SEQUENCE_TOKENS = 4096
SHARD_PIECES = 50_000
MAX_FILLINGS = 30_000


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SetupError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(directory) / name)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result every ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian uint32 token ids. Null or blank
    text yields only ``eos_id``. Each row is a separate document, even if its id is null or duplicated. Columns other
    than ``doc_id`` and ``text`` are ignored. Executors do not need access to the tokenizer file.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = TokenEncoder(
                tokenizer_bc.value["definition"]
            )
        for batch in arrays.slice_batches(batches):
            ids, bounds = tokenizer_bc.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
            token_counts = np.diff(bounds) + 1
            piece_bounds = arrays.lengths_to_bounds(-(-token_counts // capacity))
            row_indices = arrays.parent_indices(piece_bounds)
            piece_indices = np.arange(len(row_indices)) - piece_bounds[row_indices]
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": arrays.to_binary_array(
                        ids, arrays.lengths_to_bounds(lengths)
                    ),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = SHARD_PIECES,
    max_fillings: int = MAX_FILLINGS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a gapless ``offset``. Each ``length`` must be from 1 to ``capacity``.

    Only the lengths are shuffled, hash-partitioned into shards of about ``shard_pieces`` rows. Each shard therefore has
    the length distribution of the whole table, and sharding costs about one extra sequence per shard. Shards are packed
    by bin completion. ``max_fillings`` limits each search; at the limit the best packing so far is used, so every
    piece is always assigned. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        "length", struct("*").alias("piece")
    )
    rows = materialize(rows.withColumn("row", monotonically_increasing_id()))
    n_shards = max(1, math.ceil(rows.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        row_ids = shard["row"].to_numpy()
        lengths = shard["length"].to_numpy()
        if not ((lengths >= 1) & (lengths <= capacity)).all():
            raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
        bins = pack_lengths(lengths.tolist(), capacity, max_fillings)
        packed_lengths = np.concatenate(bins)
        bin_bounds = arrays.lengths_to_bounds([len(items) for items in bins])
        bin_indices = arrays.parent_indices(bin_bounds)
        token_offsets = arrays.lengths_to_bounds(packed_lengths)
        length_order = np.argsort(packed_lengths, kind="stable")
        return pa.table(
            {
                "row": row_ids[
                    np.lexsort((arrays.mix(row_ids.astype(np.uint64)), lengths))
                ],
                "sequence_id": bin_indices[length_order] * n_shards
                + shard["shard"][0].as_py(),
                "offset": (token_offsets[:-1] - token_offsets[bin_bounds[bin_indices]])[
                    length_order
                ],
            }
        )

    shards = rows.select(
        "row", "length", pmod(xxhash64("row"), lit(n_shards)).cast("int").alias("shard")
    )
    shards = shards.repartitionById(n_shards, "shard").groupBy("shard")
    assignments = materialize(
        shards.applyInArrow(pack_shard, "row long, sequence_id long, offset long")
    )
    return rows.join(broadcast_if_small(assignments), "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, doc_ids, offsets, ids)`` with each sequence's piece offsets and concatenated token ids."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    columns = (
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )
    return packed.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)
