"""Benchmark leaks found through templates.

Numbers, names and units become typed placeholders, so a question that was only
given new values keeps its template. Windows of template words are hash-joined
with those of the benchmark. What the placeholders stood for is compared as
well: each value of the benchmark must keep turning into the same value. Items
too short or too full of values for that are found word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.scratch import Scratch
from touchline.llm.text import Texts, keys, mix, sequence_hashes, texts

WINDOW = 6
MAX_FILTER_BITS = 1 << 26

# units of length, mass, volume, time, speed, power, temperature, data, money and share
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal ms s sec min h hr hrs hour hours day days week weeks month months "
         "year years km/h mph m/s w kw kwh v a hz j n pa c f k b kb mb gb tb usd eur gbp dollars euros cents percent").split()

NUMBER, NAME, UNIT = keys(3, 41)

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
_IN_NUMBER = _DIGIT | np.isin(_BYTES, [ord(c) for c in ".,:/-"])
_STOP = np.isin(_BYTES, [ord(c) for c in ".!?:"])
_AROUND = np.isin(_BYTES, [ord(c) for c in ".,;:!?\"'`()[]{}<>*_"])


def _unit_hashes() -> np.ndarray:
    run = next(texts(pa.array(UNITS)))
    return np.sort(run.span_hashes(run.offsets[:-1], run.offsets[1:]))


def template_words(run: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template word and slot value of every word, and where each text's words begin.

    Punctuation around a word is left out, and so are words of nothing else. A
    word with a capital inside a sentence is a name. Slot values are 0 for
    literal words.
    """
    starts, ends, bounds = run.words()
    solid = _DIGIT[run.data] | _LETTER[run.data]
    at = np.flatnonzero(solid)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    first = at[np.minimum(np.searchsorted(at, starts), len(at) - 1)]
    last = at[np.maximum(np.searchsorted(at, ends) - 1, 0)] + 1
    kept = (first >= starts) & (first < ends)
    after_stop = np.ones(len(starts), bool)
    after_stop[1:] = _STOP[run.data[ends[:-1] - 1]]
    breaks = np.concatenate([[0], np.cumsum(run.data == 10)])
    after_stop[1:] |= breaks[starts[1:]] > breaks[starts[:-1]]
    after_stop[bounds[:-1][np.diff(bounds) > 0]] = True
    bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
    first, last, after_stop = first[kept], last[kept], after_stop[kept]
    value = run.span_hashes(first, last)
    plain = np.concatenate([[0], np.cumsum(_IN_NUMBER[run.data])])
    number = _DIGIT[run.data[first]] & (plain[last] - plain[first] == last - first)
    head, second = run.data[first], run.data[np.minimum(first + 1, len(run.data) - 1)]
    capital = (head >= 65) & (head <= 90) | (head == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    name = capital & ~after_stop
    unit = np.zeros(len(value), bool)
    unit[1:] = number[:-1] & np.isin(value[1:], _unit_hashes())
    word = np.select([number, unit, name], [NUMBER, UNIT, NAME], value)
    return word, np.where(number | unit | name, value, np.uint64(0)), bounds


def _windows(run: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text, place and slot values of every window that is at least half literal."""
    word, slot, bounds = template_words(run)
    n = max(len(word) - WINDOW + 1, 0)
    hashes, literal, weights = np.zeros(n, np.uint64), np.zeros(n, np.int64), keys(WINDOW, 43)
    for j in range(WINDOW):
        hashes += word[j:j + n] * weights[j]
        literal += slot[j:j + n] == 0
    owner = np.searchsorted(bounds, np.arange(n), side="right") - 1
    good = np.flatnonzero((np.arange(n) + WINDOW <= bounds[owner + 1]) & (2 * literal >= WINDOW)) if n else np.zeros(0, np.int64)
    slots = np.stack([slot[good + j] for j in range(WINDOW)], 1) if len(good) else np.zeros((0, WINDOW), np.uint64)
    return mix(hashes[good]), owner[good] if n else good, good - bounds[owner[good]] if n else good, slots


def _may_hold(table: np.ndarray, bits: int, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set in a table of ``_filter_table``."""
    at = hashes & np.uint64(bits - 1)
    return (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def exact_words(run: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with its values and signs, and where each text's words begin.

    Quotes, brackets and stops around a word are left out; a word of nothing else stays.
    """
    starts, ends, bounds = run.words()
    at = np.flatnonzero(~_AROUND[run.data])
    if len(at):
        first = at[np.minimum(np.searchsorted(at, starts), len(at) - 1)]
        last = at[np.maximum(np.searchsorted(at, ends) - 1, 0)] + 1
        inner = (first >= starts) & (first < ends)
        starts, ends = np.where(inner, first, starts), np.where(inner, last, ends)
    return run.span_hashes(starts, ends), bounds


def _item_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (item_id, sequence, window, length) of the items without a template window; ``window`` is of their first words."""
    for batch in batches:
        for part in texts(batch.column(1)):
            word, bounds = exact_words(part)
            rows = np.setdiff1d(np.flatnonzero(np.diff(bounds)), _windows(part)[1])
            start, stop = bounds[rows], bounds[rows + 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows + part.first)), pa.array(sequence_hashes(word, start, stop).view(np.int64)),
                 pa.array(sequence_hashes(word, start, np.minimum(stop, start + WINDOW)).view(np.int64)), pa.array(stop - start)],
                ["item_id", "sequence", "window", "length"])


def _document_sequences(lengths: list[int], bits: int, seen):
    """Rows (id, sequence) for runs of words as long as an item, where the first words may be an item's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1)):
                word, bounds = exact_words(part)
                start = np.arange(len(word))
                owner = np.searchsorted(bounds, start, side="right") - 1
                starts = {}
                for n in sorted({min(n, WINDOW) for n in lengths}):
                    fits = start[start + n <= bounds[owner + 1]]
                    starts[n] = fits[_may_hold(seen.value, bits, sequence_hashes(word, fits, fits + n))]
                for n in lengths:
                    at = starts[min(n, WINDOW)]
                    at = at[at + n <= bounds[owner[at] + 1]]
                    found = np.unique(np.stack([owner[at].astype(np.uint64), sequence_hashes(word, at, at + n)]), axis=1)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(found[0].astype(np.int64) + part.first)),
                                                      pa.array(found[1].view(np.int64))], ["id", "sequence"])
    return run


def _first_seen(owner: np.ndarray, hashes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether a window is the first of its text with this hash and these slot values."""
    first = np.zeros(len(hashes), bool)
    values = (slots * keys(WINDOW, 47)).sum(1, dtype=np.uint64)
    first[np.unique(mix(mix(hashes + values) + owner.astype(np.uint64)), return_index=True)[1]] = True
    return first


def _window_rows(bits: int = 0, seen=None):
    """Rows (id, part, window, place, slots, first); with a filter only windows that may be in the benchmark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None if seen is None else seen.value
        for batch in batches:
            for part in texts(batch.column(1)):
                hashes, owner, place, slots = _windows(part)
                if table is not None:
                    near = _may_hold(table, bits, hashes)
                    hashes, owner, place, slots = hashes[near], owner[near], place[near], slots[near]
                if len(hashes):
                    lists = pa.ListArray.from_arrays(pa.array((np.arange(len(hashes) + 1) * WINDOW).astype(np.int32)),
                                                     pa.array(slots.reshape(-1).view(np.int64)))
                    rows = pa.array(owner + part.first)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), batch.column(2).take(rows), pa.array(hashes.view(np.int64)), pa.array(place), lists,
                         pa.array(_first_seen(owner, hashes, slots))], ["id", "part", "window", "place", "slots", "first"])
    return run


def _filter_table(windows: DataFrame, n: int) -> tuple[int, np.ndarray]:
    """A bit per possible window hash, at most ``MAX_FILTER_BITS`` of them whatever the benchmark's size."""
    bits = min(MAX_FILTER_BITS, max(1 << 16, 1 << (256 * max(n, 1)).bit_length()))
    at = F.col("window").bitwiseAND(bits - 1)
    words = (windows.select(F.shiftright(at, 6).alias("word"), F.expr("shiftleft(1L, cast(window & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(bits // 64, np.uint64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return bits, table


def _exact_leaks(docs: DataFrame, items: DataFrame, scratch: Scratch) -> DataFrame | None:
    """(id, item_id) of documents with an item that has no template window; None if there is no such item."""
    kind = lambda df: df.schema["id"].dataType.simpleString()
    exact = scratch.table(items.mapInArrow(_item_sequences, f"item_id {kind(items)}, sequence long, window long, length long"), "exact")
    lengths = [r["length"] for r in exact.select("length").distinct().orderBy("length").collect()]
    if not lengths:
        return None
    bits, table = _filter_table(exact, exact.count())
    held = docs.sparkSession.sparkContext.broadcast(table)
    found = docs.select("id", "text").mapInArrow(_document_sequences(lengths, bits, held), f"id {kind(docs)}, sequence long")
    return found.join(exact, "sequence").select("id", "item_id").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", coverage: float = 0.3, agreement: float = 0.8) -> DataFrame:
    """(id, item_id, coverage, agreement) for every document that holds a benchmark item.

    ``coverage`` is the share of the item's template windows found in the
    document, ``agreement`` the share of slot values that keep their usual
    counterpart (1 without slots). Each occurrence of the item is judged by
    itself, so variants with other values beside it don't hide it; so is the
    document as a whole, for an item told in scattered pieces. The values
    returned are those of the fullest that passes. Items of fewer than
    ``WINDOW`` words, or made of placeholders mostly, are found word for word
    only, whatever their length, with a coverage and agreement of 1. Rows that
    repeat an id count as one document; NULL texts hold nothing, and a document
    without an id is reported with a NULL id. Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "leaks")
    rows = lambda df, key, text: df.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("part"))
    schema = lambda df, key: (f"id {df.schema[key].dataType.simpleString()}, part long, window long, place long, slots array<long>, "
                              "first boolean")
    wanted = scratch.table(rows(benchmark, item_col, item_text_col).mapInArrow(_window_rows(), schema(benchmark, item_col))
                           .dropDuplicates(["id", "window", "place"])
                           .select(F.col("id").alias("item_id"), "window", "place", F.col("slots").alias("item_slots")), "benchmark")
    bits, table = _filter_table(wanted, wanted.count())
    held = spark.sparkContext.broadcast(table)
    # occurrences side by side are an item's length apart, so half of it never holds two
    sizes = scratch.table(wanted.groupBy(F.col("item_id").alias("sized_item")).agg(
        F.countDistinct("place").alias("windows"), F.floor((F.max("place") + WINDOW) / 4).alias("slack")), "sizes")
    found = rows(docs, id_col, text_col).mapInArrow(_window_rows(bits, held), schema(docs, id_col)).withColumnRenamed("place", "at")
    hits = scratch.table(found.join(wanted, "window").select("id", "part", "item_id", "place", "at", "item_slots", "slots", "first"), "hits")

    shift = F.col("at") - F.col("place")
    cell = F.floor(shift / F.col("slack"))
    whole = F.when(F.col("first"), F.when(F.col("id").isNull(), F.col("part")).otherwise(F.lit(0)))
    occurrences = F.array_compact(F.array(F.xxhash64("part", F.lit("exact"), shift), F.xxhash64("part", F.lit("near"), cell),
                                          F.xxhash64("part", F.lit("near"), cell + 1), whole))
    placed = hits.join(sizes, hits["item_id"].eqNullSafe(sizes["sized_item"])).select(
        "id", "item_id", "place", "item_slots", "slots", "windows", F.explode(occurrences).alias("occurrence"))
    group = ["id", "item_id", "occurrence"]
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & a["item_id"].eqNullSafe(b["item_id"]) & (a["occurrence"] == b["occurrence"])
    covered = scratch.table(placed.groupBy(*group, "windows").agg(F.countDistinct("place").alias("found")).select(
        *group, (F.col("found") / F.col("windows")).alias("coverage")).where(F.col("coverage") >= coverage), "covered")
    values = (placed.join(covered, same(placed, covered), "left_semi")
              .select(*group, F.explode(F.arrays_zip("item_slots", "slots")).alias("s")).where("s.item_slots <> 0")
              .groupBy(*group, "s.item_slots", "s.slots").agg(F.count("*").alias("n"))
              .groupBy(*group, "item_slots").agg(F.max("n").alias("usual"), F.sum("n").alias("n"))
              .groupBy(*group).agg((F.sum("usual") / F.sum("n")).alias("agreement")))
    leaks = (covered.join(values, same(covered, values), "left")
             .select(covered["id"], covered["item_id"], "coverage", F.coalesce("agreement", F.lit(1.0)).alias("agreement"))
             .where(F.col("agreement") >= agreement)
             .groupBy("id", "item_id").agg(F.max(F.struct("coverage", "agreement")).alias("best"))
             .select("id", "item_id", "best.coverage", "best.agreement"))
    exact = _exact_leaks(rows(docs, id_col, text_col), rows(benchmark, item_col, item_text_col), scratch)
    return leaks if exact is None else leaks.union(exact.select("id", "item_id", F.lit(1.0), F.lit(1.0)))
