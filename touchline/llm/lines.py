"""Recurring lines dropped by a log-template tree.

Each line descends a tree of fixed depth: its word count, its two leading
words, and a template. Words with digits are variable, and so is one quarter of
the line at a time, so lines that differ in a name, a date or a short phrase
fit one template. Shorter lines may differ in one name, the shortest in
nothing. Each line ends in one leaf, its most frequent template, and a leaf
with lines of several documents stays in the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.scratch import Scratch, few, free_names
from touchline.llm.text import Texts, keys, mix, sequence_hashes, texts

PARTS, LEADING, VARIABLE = 4, 2, keys(1, 53)[0]
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))


def name_templates(run: Texts, starts: np.ndarray, word: np.ndarray, first: np.ndarray, n: np.ndarray,
                   least: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and template of each name that leaves at least ``least`` other words of its line.

    A name is a run of words with capitals, of any length; a single capital that
    begins a line is none. ``word``, ``first`` and ``n`` are the hashes of all
    words, and each line's first word and number of words.
    """
    head, second = run.data[starts], run.data[np.minimum(starts + 1, len(run.data) - 1)]
    capital = (head >= 65) & (head <= 90) | (head == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    begins, ends = np.zeros(len(word) + 1, bool), np.zeros(len(word) + 1, bool)
    begins[first], ends[first + n] = True, True
    before = np.concatenate([[False], capital[:-1]]) & ~begins[:-1]
    after = np.concatenate([capital[1:], [False]]) & ~ends[1:]
    start, stop = np.flatnonzero(capital & ~before), np.flatnonzero(capital & ~after) + 1
    line = np.searchsorted(first, start, side="right") - 1
    good = (n[line] - (stop - start) >= least) & ~(begins[start] & (stop - start == 1))
    start, stop, line = start[good], stop[good], line[good]
    left, right = sequence_hashes(word, first[line], start), sequence_hashes(word, stop, first[line] + n[line])
    return line, mix(left * keys(2, 61)[0] + right * keys(2, 61)[1])


def line_templates(run: Texts, min_words: int, min_wild: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and number of every line with words, the bounds of its templates, and all templates.

    The first template holds the whole line, exactly in lines under
    ``min_words`` words. Lines of ``min_wild`` words have others that leave out a
    quarter each, those between the two have others that leave out a name each.
    """
    starts, ends, bounds = run.words()
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.uint64)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[run.data])])
    variable = digits[ends] > digits[starts]
    owner = np.repeat(np.arange(len(run)), np.diff(bounds))
    breaks = np.concatenate([[0], np.cumsum(run.data == 10)])
    line = breaks[starts]
    first = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])]))
    n = np.diff(np.append(first, len(starts)))
    literal = 2 * np.add.reduceat(variable.astype(np.int64), first) <= n  # rows of numbers have no template
    literal &= n >= min_words
    word = np.where(variable & np.repeat(literal, n), VARIABLE, run.span_hashes(starts, ends))
    at = np.arange(len(starts)) - np.repeat(first, n)
    placed = mix(word ^ mix(at.astype(np.uint64) + np.uint64(1)))
    part = at * PARTS // np.repeat(n, n)
    sums = np.stack([np.add.reduceat(np.where(part == k, placed, np.uint64(0)), first) for k in range(PARTS)], 1)
    lead = np.add.reduceat(np.where(at < LEADING, placed, np.uint64(0)), first)
    branch = mix(lead + n.astype(np.uint64))
    weights = keys(PARTS, 59)
    whole = (sums * weights).sum(1, dtype=np.uint64)
    views = np.stack([mix(whole + branch)] + [mix(whole - sums[:, k] * weights[k] + branch + np.uint64(k + 1)) for k in range(PARTS)], 1)
    wild, all_lines = np.flatnonzero(n >= min_wild), np.arange(len(n))
    named, names = name_templates(run, starts, word, first, n, min_words)
    names, named = names[n[named] < min_wild], named[n[named] < min_wild]
    of = np.concatenate([all_lines, np.repeat(wild, PARTS), named])
    templates = np.concatenate([views[:, 0], views[wild, 1:].reshape(-1), names])[np.argsort(of, kind="stable")]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(n)))])
    return owner[first], line[first] - breaks[run.offsets[owner[first]]], bounds, templates


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5,
                         min_wild: int = 12) -> DataFrame:
    """``docs`` without lines that an earlier document keeps, plus n_recurring and n_dropped.

    A line fits several templates and takes one as its leaf: the one with the
    most lines. The document with the smallest id keeps its lines of a leaf, all
    others lose theirs, so for every line removed a line of the same template
    stays. ``n_recurring`` counts a document's lines whose leaf other documents
    share, ``n_dropped`` those removed here. Lines under ``min_words`` words
    recur only as they are, up to case and spacing; longer ones may differ in
    numbers and in one name beside ``min_words`` other words, lines of at least
    ``min_wild`` words in one quarter.

    Blank lines and NULL texts stay. Documents are told apart by id and text,
    those without an id come last, and rows that agree in both count as one.
    Existing columns of the two names are replaced, all others kept.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    docs = docs.drop("n_recurring", "n_dropped")
    key, place = F.xxhash64(id_col, text_col), F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(2)):
                owner, line, bounds, views = line_templates(part, min_words, min_wild)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(views.view(np.int64)))
                rows = pa.array(owner + part.first)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(line.astype(np.int32)),
                                                  lists], ["place", "key", "line", "templates"])

    lines = scratch.table(docs.select(place.alias("place"), key.alias("key"), F.col(text_col).alias("text")).mapInArrow(
        run, "place long, key long, line int, templates array<long>"), "templates")
    seen = lines.select("place", "key", "line", F.explode(F.array_distinct("templates")).alias("template"))
    shared = scratch.table(seen.groupBy("template").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("n"))
                           .where("low < high").select("template", "n"), "shared")
    leaves = scratch.table(seen.join(few(shared), "template").groupBy("place", "key", "line").agg(
        F.max(F.struct("n", "template")).alias("leaf")).select("place", "key", "line", "leaf.template"), "leaves")
    first = scratch.table(leaves.groupBy("template").agg(F.min(F.struct("place", "key")).alias("first"), F.min("key").alias("low"),
                                                         F.max("key").alias("high")).where("low < high").select("template", "first.key"), "first")
    keeper = few(first.select("template", F.col("key").alias("keeper")))
    marks = scratch.table(leaves.join(keeper, "template").groupBy("key").agg(
        F.countDistinct("line").alias("recurring"), F.collect_set(F.when(F.col("key") != F.col("keeper"), F.col("line"))).alias("dropped")), "marks")

    # the marks are small; while they are few the texts stay where they are
    key_name, marks_name = free_names(docs, "key", "marks")
    marks = few(marks.select(F.col("key").alias(key_name), F.struct("recurring", "dropped").alias(marks_name)))
    joined, dropped = docs.join(marks, key == F.col(key_name), "left"), F.col(f"{marks_name}.dropped")
    kept = F.filter(F.split(text_col, "\n", -1), lambda _, i: ~F.array_contains(dropped, i))
    cleaned = F.when(F.size(dropped) > 0, F.array_join(kept, "\n")).otherwise(F.col(text_col))
    return joined.select(*[cleaned.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
                         F.coalesce(f"{marks_name}.recurring", F.lit(0)).alias("n_recurring"),
                         F.greatest(F.size(dropped), F.lit(0)).cast("long").alias("n_dropped"))
