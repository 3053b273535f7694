"""Best-fit packing of token pieces into training sequences, planned over the whole corpus.

Spark computes a histogram of piece lengths. It has at most ``capacity`` entries and is the only
input :mod:`riskfold.llm.bin_packing` needs. Spark then ranks the pieces within each length, and
the rank maps each piece to its slot in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from riskfold.llm.bin_packing import BinPattern, plan_bins
from riskfold.llm.corpus import store
from riskfold.sources.tables import create_small_df

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "copies",
    "first_offset",
)
_SLOT_SCHEMA = StructType([StructField(name, LongType()) for name in _SLOT_COLUMNS])


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, replacing any existing columns of those names.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns
    are preserved. Sequences are numbered from 0 and filled contiguously from offset 0. Ties in
    length are broken by a hash of the id. Every row gets its own slot, including duplicates.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    length_counts = pieces.groupBy(coalesce("length", lit(0))).count()
    plan = plan_bins(dict(length_counts.limit(capacity + 1).collect()), capacity)
    # Safe to broadcast: the plan has a few patterns per possible length, regardless of row count.
    slots = broadcast(
        create_small_df(pieces.sparkSession, _iter_slots(plan), _SLOT_SCHEMA)
    )
    return (
        _rank_within_length(pieces)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id, length, doc_ids, offsets, token_ids``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            token_ids.alias("token_ids"),
        )
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return each piece as a ``row`` struct with its ``length`` and ``rank`` within that length.

    Salting spreads frequent lengths across partitions to avoid skew. Cumulative counts per salt
    then convert the local row numbers to global ranks.
    """
    num_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(xxhash64("doc_id", "piece"), lit(num_partitions))
    salted = pieces.select(struct("*").alias("row"), "length", salt.alias("salt"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", (running_count - col("count")).alias("before"))
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = col("before") + row_number().over(salt_window) - 1
    return salted.join(
        salt_offsets.hint("shuffle_hash"), ["length", "salt"]
    ).withColumn("rank", rank)


def _iter_slots(plan: list[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, first sequence and first offset for each length in each pattern."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for items, num_bins in plan:
        offset = 0
        for length, copies in items.items():
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * num_bins
            yield length, first_rank, next_rank[length], first_sequence, copies, offset
            offset += copies * length
        first_sequence += num_bins
