"""Corpus jobs ``job(spark, data_dir) -> DataFrame`` over a folder of Parquet tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import alignment, chat, jaccard, lines, mixing, packing, privacy, quality, sharding, templates, toxicity, vectors, whitening


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold: a stable remainder of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _predictions(scored: DataFrame, held_out: Column, least: float = 0.3) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 80 % or more of their five-word shingles."""
    found = jaccard.similar_documents(_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels; the rest is held out."""
    labels = _table(spark, data_dir, "labels").where(_fold(5) != 0)
    scored = quality.score_quality(_table(spark, data_dir, "documents"), labels).withColumnRenamed("id", "doc_id")
    return _predictions(scored, _fold(5) == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; the rest is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels").where(_fold(4) != 2))
    return _predictions(toxicity.score_toxicity(docs, model), _fold(4) == 2, toxicity.TOXIC_FROM)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of embeddings that point in nearly the same direction (cosine 0.95 or more)."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = mixing.with_sizes(_table(spark, data_dir, "documents").select("doc_id", "source", "text")).drop("text")
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    found = templates.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def shards(spark: SparkSession, data_dir: str, max_bytes: int = 64 << 20) -> DataFrame:
    """The shard of every document, none with more than ``max_bytes`` of text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"))
    return sharding.assign_shards(docs, ["doc_id"], F.col("bytes"), max_bytes)


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document already has."""
    return lines.drop_recurring_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """What training would see of each conversation, read back from the formatted text and its mask.

    Turn count, a digest of all turns, and length and digest of the text that
    carries loss: two formats of the same conversations can be compared by it.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                turns = chat.parse(row["text"])
                learnt = "".join(chat.masked_texts(row["text"], row["token_starts"], row["token_ends"], np.array(row["loss"], bool)))
                sha = [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest()
                       for t in ("".join(f"{role}\n{text}\n" for role, text in turns), learnt)]
                found.append((row["conv_id"], len(turns), sha[0], len(learnt), sha[1], len(row["text"])))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*found) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return chat.format_conversations(rows).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = "change me") -> DataFrame:
    """Documents with personal values replaced by pseudonyms; pass a secret ``key`` of your own."""
    return privacy.pseudonymise(_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usable embedding and component: its whitened value, with how far the fit can be trusted.

    ``explained`` is the component's share of the variance, ``identity_error``
    how far the whitened vectors are from uncorrelated unit variance.
    ``deviation`` is NULL where it doesn't fit a long.
    """
    table = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(table)
    rows = whitening.whiten(table, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                       F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened", F.get(shares, F.col("place")).alias("explained"),
                       F.lit(model.identity_error).alias("identity_error"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies when all are packed into sequences of 1,024 tokens."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), with_ids=False)
    return packing.place_pieces(pieces).withColumnRenamed("id", "doc_id")


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well two tokenizers' tokens of each document match, and how common each match is in the corpus."""
    return alignment.link_statistics(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
