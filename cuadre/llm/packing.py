"""Pack documents into fixed-length training sequences, splitting only those that are too long.

``tokenize_into_pieces`` tokenizes documents, ``pack_pieces`` assigns the pieces to sequences, and
``assemble_sequences`` concatenates their token ids. A full-length piece forms its own sequence.
Packing the rest is NP-hard, so they are hash-partitioned into groups of a few thousand, each with
the corpus's length distribution, and each group is packed independently using bin completion.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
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
from pyspark.sql.types import StructType

from cuadre.llm.bin_completion import complete_bins
from cuadre.llm.tokens import ID_TYPE, Vocabulary
from cuadre.llm.words import as_strings, iter_chunks
from cuadre.scratch import new_folder
from cuadre.session import get_shuffle_partitions

SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 4000
FILLINGS_PER_PIECE = 2

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "sequence_id long, offset long"


def default_tokenizer_path() -> str:
    """Return the path of the byte-level tokenizer in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``eos_id`` is appended to every document, so an empty text yields just that token. A document
    that fits in a sequence is one piece. A longer one is split into full-length pieces, with the
    remainder in the first piece. Every row is treated as a document, even if its id is null or
    duplicated. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_vocab = sc.broadcast(tuple(Vocabulary.from_file(tokenizer_file)))
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize

    def iter_pieces(encoded: list[bytes]) -> Iterator[tuple]:
        for row, ids in enumerate(encoded):
            ends = range(len(ids) // id_size, 0, -sequence_length)[::-1]
            for piece, (start, stop) in enumerate(pairwise([0, *ends])):
                yield row, piece, start, stop - start, ids[
                    start * id_size : stop * id_size
                ]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Vocabulary(*broadcast_vocab.value).encoder()
        for doc_ids, texts in (batch.columns for batch in batches):
            for chunk in iter_chunks(texts):
                encoded = [
                    encode(text) + eos_bytes for text in as_strings(texts[chunk])
                ]
                rows, piece, *rest = zip(*iter_pieces(encoded), strict=True)
                columns = [
                    doc_ids[chunk].take(list(rows)),
                    pa.array(piece, pa.int32()),
                    *rest,
                ]
                yield pa.record_batch(columns, schema.names)

    texts_df = docs.selectExpr("doc_id", "CAST(text AS string)")
    schema = StructType([texts_df.schema[0], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts_df.mapInArrow(tokenize, schema)


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
    fillings_per_piece: float = FILLINGS_PER_PIECE,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, replacing those columns if present.

    Each row's ``length`` must be from 1 to ``sequence_length``. Every row is placed, including
    duplicates, and pieces are contiguous within a sequence. ``fillings_per_piece`` only limits the
    search budget for improving on best fit. The pieces are written once to shared storage, so that
    they can be counted and survive executor loss without being tokenized again.
    """
    spark = pieces.sparkSession
    indexed_df = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("piece"),
        monotonically_increasing_id().alias("serial"),
        col("length").eqNullSafe(sequence_length).alias("is_full"),
    )
    staging_path = new_folder(spark, "pieces")
    indexed_df.write.parquet(staging_path, compression="zstd")
    staged_df = spark.read.schema(indexed_df.schema).parquet(staging_path)
    partial_df = staged_df.filter("NOT is_full").selectExpr(
        "piece", "serial", "piece.length"
    )
    num_groups = math.ceil(partial_df.count() / group_pieces) or 1

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("serial")
        lengths = group["length"].to_pylist()
        if not all(length and 0 < length <= sequence_length for length in lengths):
            raise ValueError(f"A piece must have 1 to {sequence_length} tokens")
        bins = complete_bins(
            lengths, sequence_length, fillings_per_piece * len(lengths)
        )
        bin_indices, offsets = _assign_placements(lengths, bins)
        sequence_ids = 2 * (bin_indices * num_groups + group["group"][0].as_py())
        return pa.table(
            {"piece": group["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # The unique serial spreads duplicate rows across groups and gives full pieces a sequence id.
    bucketed_df = partial_df.withColumn(
        "group", pmod(xxhash64("serial"), lit(num_groups)).cast("int")
    )
    schema = StructType(
        [staged_df.schema["piece"], *StructType.fromDDL(_PLACEMENT_SCHEMA)]
    )
    return (
        bucketed_df.repartitionById(
            min(num_groups, get_shuffle_partitions(spark)), "group"
        )
        .groupBy("group")
        .applyInArrow(pack_group, schema)
        .union(staged_df.filter("is_full").selectExpr("piece", "2 * serial + 1", "0L"))
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _assign_placements(
    lengths: list[int], bins: list[tuple[int, ...]]
) -> tuple[np.ndarray, np.ndarray]:
    """Match rows to bin slots of the same length and return each row's bin index and offset."""
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    bin_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    for bin_idx, sizes in enumerate(bins):
        offset = 0
        for size in sizes:
            row = rows_by_length[size].pop()
            bin_indices[row], offsets[row] = bin_idx, offset
            offset += size
    return bin_indices, offsets
