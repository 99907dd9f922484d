"""Best-fit packing of tokenised documents into sequences of one length.

How many pieces of each length there are is all that packing needs to know.
Best fit runs over these counts: it places all pieces of a length at once and
notes ranges of slots, so the plan's size depends on the sequence length and
not on the data. Pieces then take their slots by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.scratch import Scratch
from touchline.llm.text import texts
from touchline.llm.vocabularies import byte_level, tokenizer_path
from touchline.operators.ordered import prefix_sums


def cut(n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, number, start and length of the pieces of documents with ``n`` tokens; only a first piece is shorter than ``size``."""
    count = np.maximum(-(-n // size), 1)
    owner = np.repeat(np.arange(len(n)), count)
    piece = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    first = (n - (count - 1) * size)[owner]
    return owner, piece, np.where(piece == 0, 0, first + (piece - 1) * size), np.where(piece == 0, first, size)


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 1024, end_id: int = 2,
                 tokenizer_dir: str | None = None, tokenizer_file: str = "byte_bpe_50k.json", with_ids: bool = True) -> DataFrame:
    """One row per piece of each document: id, piece, start, length, ids_crc32 and ids.

    A document is its text's tokens, none for NULL, and then ``end_id``. Only
    documents of more than ``size`` tokens are cut. ``ids_crc32`` is a checksum
    of the ids as little-endian unsigned 32-bit numbers. Without ``with_ids`` the
    ids themselves are left out, for plans and statistics. Every row of ``docs``
    is a document, also where ids repeat. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level(tokenizer_path(tokenizer_dir, tokenizer_file))
        for batch in (batch.slice(part.first, len(part)) for batch in batches for part in texts(batch.column(1))):
            found = [np.array([*encoding.encode(text or "", allowed_special="all"), end_id], "<u4") for text in batch.column(1).to_pylist()]
            owner, piece, start, length = cut(np.array([len(ids) for ids in found], np.int64), size)
            slices = [found[o][s:s + n] for o, s, n in zip(owner.tolist(), start.tolist(), length.tolist())]
            columns = [batch.column(0).take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                       pa.array([zlib.crc32(ids) for ids in slices], pa.int64())]
            if with_ids:
                bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, "<u4"), *slices]).astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "ids"][:len(columns)])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else ""))


def plan_slots(counts: dict[int, int], size: int) -> np.ndarray:
    """Ranges of slots for ``counts`` pieces by length, the longest first.

    Each row (rank, length, sequence, each, offset) serves the pieces from that
    rank on, counted over all pieces in falling length: ``each`` of them side by
    side from ``offset`` on in every sequence from ``sequence`` on. A piece goes
    to the sequence with the least room that holds it.
    """
    open_ranges: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, number of sequences)
    rows, rank, used = [], 0, 0
    for length, left in sorted(counts.items(), reverse=True):
        for room in [*sorted(r for r in open_ranges if r >= length), size]:
            each = room // length
            if room == size:
                open_ranges[room] = [(used, -(-left // each))] if left else []
                used += -(-left // each)
            while left and open_ranges[room]:
                first, n = open_ranges[room].pop()
                for share, number in ((each, min(n, left // each)), (left % each, 1)):
                    if n and number and share and left:
                        rows.append((rank, length, first, share, size - room))
                        open_ranges.setdefault(room - share * length, []).append((first, number))
                        rank, left, first, n = rank + share * number, left - share * number, first + number, n - number
                if n:
                    open_ranges[room].append((first, n))
            if not open_ranges[room]:
                del open_ranges[room]
    return np.array(rows, np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """``pieces`` of ``token_pieces`` with sequence_id and offset, their place in sequences of ``size`` tokens.

    Sequences are filled from offset 0 without gaps. Pieces of one length are
    interchangeable; they take slots in the order of id and piece.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    pieces = scratch.table(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    plan = pieces.sparkSession.sparkContext.broadcast(plan_slots(counts, size))
    ranked = prefix_sums(pieces.withColumn("rank", F.lit(1).cast("long")), [], [F.col("length").desc(), "id", "piece"], ["rank"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, length, sequence, each, offset = plan.value.T
        for batch in batches:
            rank = np.asarray(batch.column(batch.num_columns - 1))
            at = np.searchsorted(start, rank, side="right") - 1
            turn, place = np.divmod(rank - start[at], each[at])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence[at] + turn), pa.array(offset[at] + place * length[at])],
                                             names)

    names = [*pieces.columns, "sequence_id", "offset"]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.select(*pieces.columns, "rank_cum").mapInArrow(run, f"{fields}, sequence_id long, offset long")


def fill_sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence of ``place_pieces``: sequence_id, its ids, and where in it each document's piece begins."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("starts"))
