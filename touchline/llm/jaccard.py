"""Documents linked by the Jaccard similarity of their word shingles.

The work runs in three steps, each linear in what the one before left over:

1. Texts with the same shingle set become one node. Min-hash bands put similar
   nodes into buckets: with the defaults a pair at similarity 0.8 meets in fewer
   than 3 of 20 buckets with a chance of about 1e-6, however large the corpus is.
2. Each node is compared exactly with the first node of its buckets. That joins
   nearly all copies of a text, however many there are, without listing pairs.
3. Nodes that still meet other groups often enough go to a token-group matrix: it stores
   the union of each group's shingles, bounds what a document can share with a
   group, and opens only groups whose bound allows a link. Large buckets are cut
   into blocks, so that no task holds a whole hot bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.blocks import list_values, whole_blocks
from touchline.llm.components import components
from touchline.llm.scratch import Scratch
from touchline.llm.text import keys, mix, shingle_hashes, texts

BANDS, ROWS = 20, 2
BLOCK_SHINGLES = 1 << 20
MAX_BROADCAST_IDS = 4_000_000  # 64 MB on each executor
LEAST_BUCKETS = 3


def _per_text(values: np.ndarray, bounds: np.ndarray, reduce) -> np.ndarray:
    """Reduce each text's values; texts without values get 0."""
    out = np.zeros(len(bounds) - 1, np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = reduce(values, bounds[full])
    return out


def _signatures(size: int):
    a, b = keys(BANDS * ROWS, 3), keys(BANDS * ROWS, 5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1)):
                hashes, bounds = shingle_hashes(part, size)
                bands = np.zeros((len(part), BANDS), np.uint64)
                for i in range(BANDS * ROWS):
                    least = _per_text((hashes ^ b[i]) * a[i], bounds, np.minimum.reduceat)
                    bands[:, i // ROWS] = mix(bands[:, i // ROWS] + least + np.uint64(i))
                n = np.diff(bounds)
                kept = np.repeat(n > 0, BANDS)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum((n > 0) * BANDS)]).astype(np.int32)),
                    pa.array(bands.reshape(-1)[kept].view(np.int64)))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, len(part)), pa.array(n, pa.int64()),
                    pa.array(_per_text(hashes, bounds, np.add.reduceat).view(np.int64)),
                    pa.array(_per_text(mix(hashes), bounds, np.bitwise_xor.reduceat).view(np.int64)), lists],
                    ["id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1)):
                hashes, bounds = shingle_hashes(part, size)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, len(part)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                    ["node", "shingles"])
    return run


def linked_across_groups(tokens: np.ndarray, bounds: np.ndarray, group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets of different groups that are enough to join all linked groups.

    Set ``i`` is ``tokens[bounds[i]:bounds[i + 1]]`` without repeats. The matrix
    has one row per distinct token and one column per group, held sparsely: a
    set can reach the similarity only with groups whose union holds
    ``percent`` of it.
    """
    _, group = np.unique(group, return_inverse=True)
    n_groups, sizes = int(group.max()) + 1, np.diff(bounds)
    _, token = np.unique(tokens, return_inverse=True)
    owner = np.repeat(group, sizes)
    cells = np.unique(token.astype(np.int64) * n_groups + owner)
    row_at = np.searchsorted(cells, np.arange(int(token.max()) + 2, dtype=np.int64) * n_groups)
    column = cells % n_groups
    root = list(range(n_groups))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    members = np.argsort(group, kind="stable")
    member_at = np.searchsorted(group[members], np.arange(n_groups + 1))
    largest, links = int(np.argmax(np.bincount(group))), []
    marked = np.zeros(int(token.max()) + 1, bool)
    for i in np.flatnonzero(group != largest).tolist():
        own = token[bounds[i]:bounds[i + 1]]
        lengths = row_at[own + 1] - row_at[own]
        at = np.repeat(row_at[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        shared = np.bincount(column[at], minlength=n_groups)
        for g in np.flatnonzero(shared * 100 >= percent * len(own)).tolist():
            if find(g) == find(int(group[i])):
                continue
            marked[own] = True
            for j in members[member_at[g]:member_at[g + 1]].tolist():
                both = int(np.count_nonzero(marked[token[bounds[j]:bounds[j + 1]]]))
                if 100 * both >= percent * (len(own) + int(sizes[j]) - both):
                    links.append((i, j))
                    root[find(g)] = find(int(group[i]))
                    break
            marked[own] = False
    return links


def _open_groups(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_blocks(batches):
            (tokens, bounds), node = list_values(block, "shingles"), np.asarray(block.column("node"))
            found = linked_across_groups(tokens, bounds, np.asarray(block.column("group")), percent)
            if found:
                found = np.array(found)
                yield pa.RecordBatch.from_arrays([pa.array(node[found[:, 0]]), pa.array(node[found[:, 1]])], ["a", "b"])
    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                      percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles and component_id.

    Two documents link when their sets of ``size``-word shingles share at least
    ``percent`` hundredths of their union; ``component_id`` is the smallest id
    reachable over links, the document's own id if there is none. NULL, empty
    and blank texts have no shingles and link with nothing. Rows that repeat an
    id count as one document; a row without an id takes the component of texts
    with the same shingles, or NULL. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "similar-documents")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = scratch.table(rows.mapInArrow(
        _signatures(size), "id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")
    sets = signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_a", "set_b")
    nodes = scratch.table(sets.agg(F.min("id").alias("node"), F.first("bands").alias("bands"),
                                   F.first("n_shingles").alias("n")), "nodes")

    banded = nodes.select("node", "n", F.posexplode("bands").alias("band", "value")).select(
        F.xxhash64("band", "value").alias("bucket"), "node", "n")
    shared = banded.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"),
                                          F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"))
    # buckets with the same nodes are worked on once
    shared = (shared.where("first <> last").groupBy("who", "first", "last")
              .agg(F.min("bucket").alias("bucket"), F.count("*").alias("times")).select("bucket", "first", "times"))
    members = scratch.table(banded.join(shared, "bucket"), "members")

    wanted = scratch.table(members.select(F.col("node").alias("id")).distinct(), "wanted")
    wanted = F.broadcast(wanted) if wanted.count() <= MAX_BROADCAST_IDS else wanted
    shingles = scratch.table(rows.join(wanted, "id", "left_semi").select("id", "text").mapInArrow(
        _shingles(size), "node long, shingles array<long>").dropDuplicates(["node"]), "shingles")
    pairs = members.where("node <> first").select("node", "first").distinct()
    both = F.size(F.array_intersect("x", "y"))
    to_first = scratch.table(
        pairs.join(shingles.withColumnRenamed("shingles", "x"), "node")
        .join(shingles.select(F.col("node").alias("first"), F.col("shingles").alias("y")), "first")
        .select(F.col("node").alias("a"), F.col("first").alias("b"), both.alias("both"),
                (F.size("x") + F.size("y") - both).alias("all"))
        .where(F.col("both") * 100 >= F.col("all") * percent).select("a", "b"), "links-to-first")

    known = components(to_first, scratch, "groups").withColumnRenamed("id", "node")
    grouped = scratch.table(members.join(known, "node", "left").select(
        "bucket", "node", "n", "times", F.coalesce("component", "node").alias("group")), "grouped")
    several = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    open_rows = grouped.join(several.select("bucket"), "bucket")
    often = open_rows.groupBy("node").agg(F.sum("times").alias("met")).where(F.col("met") >= LEAST_BUCKETS).select("node")
    grouped = scratch.table(open_rows.join(often, "node"), "open")
    heads = grouped.groupBy("bucket").agg(F.min_by("group", "node").alias("head"))
    minor = (F.col("group") != F.col("head")).cast("int")
    roles = grouped.join(heads, "bucket").select("bucket", "node", "n", "group", minor.alias("minor"))
    parts = roles.groupBy("bucket").agg(
        F.ceil(F.sum(F.col("n") * (1 - F.col("minor"))) / BLOCK_SHINGLES).cast("int").alias("heads"),
        F.ceil(F.sum(F.col("n") * F.col("minor")) / BLOCK_SHINGLES).cast("int").alias("minors")).where("minors > 0")
    # a head part meets every minor part, and minor parts meet one another
    side = F.sequence(F.lit(0), F.col("minors") - 1)
    place = F.pmod(F.xxhash64("node"), F.when(F.col("minor") == 1, F.col("minors")).otherwise(F.col("heads"))).cast("int")
    blocks = F.when(F.col("minor") == 0, F.transform(side, lambda j: F.xxhash64("bucket", "place", j))).otherwise(F.concat(
        F.transform(F.sequence(F.lit(0), F.col("heads") - 1), lambda i: F.xxhash64("bucket", i, "place")),
        F.transform(F.filter(side, lambda j: j != F.col("place")),
                    lambda j: F.xxhash64("bucket", F.lit("minor"), F.least(j, "place"), F.greatest(j, "place")))))
    dealt = (roles.join(parts, "bucket").withColumn("place", place)
             .select(F.explode(blocks).alias("block"), "node", "group"))
    found = scratch.table(
        dealt.join(shingles, "node").select("block", "node", "group", "shingles")
        .repartition("block").sortWithinPartitions("block").mapInArrow(_open_groups(percent), "a long, b long"), "links")

    final = components(to_first.union(found), scratch).withColumnRenamed("id", "node")
    of_set = nodes.join(final, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    joined = signed.join(of_set, ["set_a", "set_b"], "left")
    return joined.select("id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("id"))
                         .otherwise(F.col("component")).alias("component_id"))
