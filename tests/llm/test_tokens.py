"""Packing and token alignment against plain Python over the tokenizers' own results."""

import bisect
import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from touchline.llm import alignment, packing, vocabularies

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
SCHEMA = "doc_id long, text string, id string, row int, rank int, piece int, length int"


def words(seed, n):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 900, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: NULL, blanks, control strings, other scripts, long ones, exact copies and a repeated id."""
    texts = [None, "", " ", "\n\t  \n", "<|endoftext|> plain <s>", "naïve café 漢字 🙂 ﬁ １", "under ▁ score", "nul \0 byte", "x" * 5000, words(1, 9000),
             *[words(2, 300)] * 20, *[words(i, i) for i in range(3, 60)]]
    rows = [(i, text, "x", 1, 2, 3, 4) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[12], (12, "another text", None, None, None, None, None)], SCHEMA).repartition(5)


def fewest_rooms(lengths, size):
    """Sequences that best fit opens when it places one piece after the other."""
    rooms, n = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else size
        n += room == size
        bisect.insort(rooms, room - length)
    return n


@pytest.mark.parametrize("seed", range(12))
def test_plan_equals_best_fit_of_single_pieces(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(1, 40))
    counts = {int(n): int(rng.integers(1, 30)) for n in rng.integers(1, size + 1, 8)}
    plan, used = packing.plan_slots(counts, size), Counter()
    stops = [*plan[1:, 0], sum(counts.values())]
    for (rank, length, sequence, each, offset), stop in zip(plan.tolist(), stops):
        for i in range(stop - rank):
            place = offset + i % each * length
            assert used[sequence + i // each] == place
            used[sequence + i // each] = place + length
    assert max(used.values()) <= size and len(used) == fewest_rooms([n for n, times in counts.items() for _ in range(times)], size)


def test_every_token_is_packed_once(spark, docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabularies.tokenizer_path(None, "byte_bpe_50k.json"))
    want = Counter((r["doc_id"], tuple(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2])) for r in docs.collect())
    placed = packing.place_pieces(packing.token_pieces(docs, size=128), 128).cache()
    rows = placed.orderBy("id", "piece").collect()
    assert all(len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in rows)
    single = [r for r in rows if r["id"] != 12]
    found = {}
    for r in single:
        assert r["start"] == len(found.get(r["id"], [])) and (r["piece"] == 0 or r["length"] == 128)
        found[r["id"]] = found.get(r["id"], []) + r["ids"]
    assert Counter((i, tuple(ids)) for i, ids in found.items()) == Counter({k: n for k, n in want.items() if k[0] != 12})
    assert sum(r["length"] for r in rows) == sum(len(k[1]) * n for k, n in want.items())
    full = {r["sequence_id"]: (r["ids"], r["starts"]) for r in packing.fill_sequences(placed).collect()}
    assert all(full[r["sequence_id"]][0][r["offset"]:r["offset"] + r["length"]] == r["ids"] for r in rows)
    assert sum(len(ids) for ids, _ in full.values()) == sum(r["length"] for r in rows) and max(len(ids) for ids, _ in full.values()) <= 128
    assert len(full) == fewest_rooms([r["length"] for r in rows], 128)
    assert packing.place_pieces(packing.token_pieces(docs.limit(0))).count() == 0


def brute_force_groups(text):
    """Groups of the two tokenizers' ids, found by comparing every token end with every other."""
    import sentencepiece
    from tokenizers import Tokenizer
    byte = Tokenizer.from_file(vocabularies.tokenizer_path(None, "byte_bpe_50k.json"))
    byte.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=vocabularies.tokenizer_path(None, "piece_bpe_32k.model"))
    if not text:
        return []
    raw, a, b = b" " + text.encode(), byte.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    characters = {c: i for i, c in enumerate(vocabularies._byte_of_character())}
    values = list(vocabularies._byte_of_character().values())
    bytes_a = [bytes(values[characters[c]] for c in byte.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [model.id_to_piece(i)]]
    if b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
        return []
    groups, i, j = [], 0, 0
    for k in range(1, len(a) + 1):
        end = len(b"".join(bytes_a[:k]))
        for m in range(j + 1, len(b) + 1):
            size = len(b"".join(bytes_b[:m]))
            if size == end:
                groups.append((a[i:k], b[j:m]))
                i, j = k, m
            if size >= end:
                break
    return groups


def test_links_match_brute_force(docs):
    docs = docs.where("length(text) < 4000 OR text IS NULL")
    texts = [(r["doc_id"], brute_force_groups(r["text"])) for r in docs.collect()]
    counts = Counter((b[-1], a[-1]) for _, groups in texts for a, b in groups)
    best = {}
    for (b, _), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    want = []
    for doc_id, groups in texts:
        links = [counts[b[-1], a[-1]] for a, b in groups]
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                     sum(n == best[b[-1]] for n, (_, b) in zip(links, groups)), sum(links),
                     hashlib.sha256(shown.encode()).hexdigest() if groups else ""))
    got = alignment.link_statistics(docs)
    assert sorted(map(tuple, got.collect())) == sorted(want) and any(not groups for _, groups in texts)
    assert alignment.link_statistics(docs.limit(0)).count() == 0
    spans = alignment.align_documents(docs.where("doc_id = 5")).first()
    cuts = zip([0, *spans["a_stops"]], spans["a_stops"], [0, *spans["b_stops"]], spans["b_stops"])
    assert [(spans["a_ids"][i:j], spans["b_ids"][k:m]) for i, j, k, m in cuts] == dict(texts)[5]


def test_links_need_no_broadcast(docs, monkeypatch):
    few = docs.where("length(text) < 400")
    want = sorted(map(tuple, alignment.link_statistics(few).collect()))
    monkeypatch.setattr(alignment, "MAX_BROADCAST_PAIRS", 0)
    assert sorted(map(tuple, alignment.link_statistics(few).collect())) == want
