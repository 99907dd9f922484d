"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers split the same bytes. Each one's cumulative token ends go into
a dictionary from end to token; the ends that both have cut the text into
groups, the smallest stretches that both cover with whole tokens. The last
tokens of a group end together and are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.scratch import Scratch
from touchline.llm.text import texts
from touchline.llm.vocabularies import byte_level, pieces, tokenizer_path

MAX_BROADCAST_PAIRS = 2_000_000  # about 100 MB on each executor


@dataclass
class Aligned:
    """The ids of a text by both tokenizers, and where in each list every group stops."""

    a: list[int]
    b: list[int]
    stops_a: list[int]
    stops_b: list[int]

    def groups(self, names_a: list[str], names_b: list[str]) -> str:
        """All groups as text: ids joined by commas, the tokenizers by a bar, groups by semicolons."""
        a, b = [names_a[i] for i in self.a], [names_b[i] for i in self.b]
        spans = zip([0, *self.stops_a], self.stops_a, [0, *self.stops_b], self.stops_b)
        return ";".join([f"{a[i] if j - i == 1 else ','.join(a[i:j])}|{b[k] if m - k == 1 else ','.join(b[k:m])}" for i, j, k, m in spans])


def shared_stops(sizes_a: list[int], sizes_b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each list come before every byte offset at which tokens of both end."""
    ends_a, ends_b = dict(zip(accumulate(sizes_a), count(1))), dict(zip(accumulate(sizes_b), count(1)))
    shared = sorted(ends_a.keys() & ends_b.keys())
    return [ends_a[end] for end in shared], [ends_b[end] for end in shared]


class Aligner:
    """Two loaded tokenizers: a byte-level BPE and a sentencepiece model, which puts a blank before each text."""

    def __init__(self, folder: str | None, byte_file: str, piece_file: str):
        self.encoding, (self.model, self.bytes_b) = byte_level(tokenizer_path(folder, byte_file)), pieces(tokenizer_path(folder, piece_file))
        self.bytes_a = [b""] * self.encoding.n_vocab
        for i, token in enumerate(self.encoding.token_byte_values()):
            self.bytes_a[self.encoding.encode_single_token(token)] = token
        self.sizes_a, self.sizes_b = [len(t) for t in self.bytes_a], [len(t) for t in self.bytes_b]

    def align(self, column: pa.Array) -> Iterator[Aligned]:
        """One result per text; no tokens if it is NULL or empty, or if a tokenizer changes its bytes."""
        found = [text or "" for text in column.to_pylist()]
        for text, b in zip(found, self.model.encode(found, num_threads=1)):
            raw = b" " + text.encode()
            a = self.encoding.encode_ordinary(" " + text) if text else []
            if not text or b"".join([self.bytes_b[i] for i in b]) != raw or b"".join([self.bytes_a[i] for i in a]) != raw:
                yield Aligned([], [], [], [])
            else:
                yield Aligned(a, b, *shared_stops([self.sizes_a[i] for i in a], [self.sizes_b[i] for i in b]))


def _lists(rows: list, kind: pa.DataType) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)).cast(kind))


def _by_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def align_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None,
                    byte_file: str = "byte_bpe_50k.json", piece_file: str = "piece_bpe_32k.model") -> DataFrame:
    """One row per row of ``docs``: id, both tokenizers' ids (a_ids, b_ids) and the groups (a_stops, b_stops).

    Group ``g`` holds the tokens from stop ``g - 1`` up to stop ``g`` of each
    list. Strings of special tokens inside texts are plain text. The lists are
    empty for NULL and empty texts and for those whose bytes a tokenizer
    changes. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer_dir, byte_file, piece_file)
        for batch in batches:
            for part in texts(batch.column(1)):
                rows = batch.slice(part.first, len(part))
                found = list(aligner.align(rows.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *[_lists([getattr(x, name) for x in found], pa.int32()) for name in ("a", "b", "stops_a", "stops_b")]],
                    ["id", "a_ids", "b_ids", "a_stops", "b_stops"])

    kind = docs.schema[id_col].dataType.simpleString()
    return _by_text(docs, id_col, text_col).mapInArrow(
        run, f"id {kind}, a_ids array<int>, b_ids array<int>, a_stops array<int>, b_stops array<int>")


def link_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None,
                    byte_file: str = "byte_bpe_50k.json", piece_file: str = "piece_bpe_32k.model") -> DataFrame:
    """One row per row of ``docs`` with what its links are worth for mapping one vocabulary onto the other.

    n_a, n_b and n_groups count tokens and groups. n_links counts linked token
    pairs; a pair of ids counts corpus-wide as often as it is linked. n_best
    counts the links whose pair is the most frequent one of its b id, ties
    included, count_sum adds up the links' counts. groups_sha256 is a digest of
    all groups, empty without tokens. See ``align_documents`` for texts without
    tokens. Rows with equal ids stay separate.
    """
    scratch = Scratch(docs.sparkSession, "alignment")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer_dir, byte_file, piece_file)
        names = [str(i) for i in range(max(len(aligner.bytes_a), len(aligner.bytes_b)))]
        for batch in batches:
            for part in texts(batch.column(1)):
                rows, numbers, digests, pairs, times = batch.slice(part.first, len(part)), [], [], [], []
                for x in aligner.align(rows.column(1)):
                    a, b = (np.array(ids, np.int64)[np.array(stops, np.int64) - 1] for ids, stops in ((x.a, x.stops_a), (x.b, x.stops_b)))
                    pair, n = np.unique(b << 32 | a, return_counts=True)
                    pairs.append(pair)
                    times.append(n)
                    numbers.append((len(x.a), len(x.b), len(a)))
                    digests.append(hashlib.sha256(x.groups(names, names).encode()).hexdigest() if x.a else "")
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *[pa.array(c, pa.int64()) for c in np.array(numbers).reshape(-1, 3).T], pa.array(digests),
                     _lists(pairs, pa.int64()), _lists(times, pa.int32())],
                    ["id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    kind = docs.schema[id_col].dataType.simpleString()
    aligned = scratch.table(_by_text(docs, id_col, text_col).mapInArrow(
        run, f"id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>")
        .withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    # a b id has at most as many rows here as the other vocabulary has ids
    of_b = Window.partitionBy(F.shiftright("pair", 32))
    counts = scratch.table(links.groupBy("pair").agg(F.sum("times").alias("count"))
                           .withColumn("best", (F.col("count") == F.max("count").over(of_b)).cast("int")), "counts")
    known = F.broadcast(counts) if counts.count() <= MAX_BROADCAST_PAIRS else counts
    worth = links.join(known, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return aligned.join(worth, "row", "left").select("id", "n_a", "n_b", "n_groups", none("n_links"), none("n_best"), none("count_sum"), "groups_sha256")
