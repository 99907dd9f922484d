"""Corpus operators on small rows with odd cases, against brute force or an exact round trip."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import chat, jaccard, lines, mixing, privacy, quality, sharding, templates, toxicity, vectors

DOCS = "doc_id long, text string, lang string, source string, id long, n_rows int"


def words(seed, n, vocabulary=4000):
    """Random words of letters."""
    return ["".join(chr(97 + int(d)) for d in f"{i:04}") for i in np.random.default_rng(seed).integers(0, vocabulary, n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, NULLs, blanks, one long text, a repeated row and columns with clashing names."""
    base = words(1, 200)
    near = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(near), " ".join(base).upper(), None, "", " \t\n", "one two", "One  two", "one two three",
             " ".join(words(2, 30000)), " ".join(words(3, 150))]
    rows = [(i, t, None if i % 3 else "en", None if i == 4 else f"s{i % 2}", 99, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[10], (None, " ".join(base), None, None, 99, 7)], DOCS)


def test_similar_documents_match_brute_force(docs):
    got = {(r["id"], r["n_shingles"], r["component_id"]) for r in jaccard.similar_documents(docs).collect()}
    size = lambda t: len({tuple(w[i:i + 5]) for w in [t.lower().split()] for i in range(len(w) - 4)})
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert got == {(0, size(texts[0]), 0), (1, size(texts[1]), 0), (2, size(texts[0]), 0), (3, 0, 3), (4, 0, 4), (5, 0, 5),
                   (6, 1, 6), (7, 1, 6), (8, 1, 8), (9, size(texts[9]), 9), (10, size(texts[10]), 10), (None, size(texts[0]), 0)}


def test_groups_join_wherever_any_members_link():
    rng, sets = np.random.default_rng(5), []
    for _ in range(12):
        base = rng.choice(3000, 60, replace=False)
        sets += [np.unique(np.concatenate([base[rng.random(60) > 0.06], rng.choice(3000, 2)])) for _ in range(4)]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    links = jaccard.linked_across_groups(np.concatenate(sets), bounds, np.arange(len(sets)), 80)

    def groups(pairs):
        label = list(range(len(sets)))
        for _ in sets:
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label
    share = lambda a, b: len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    every = [(i, j) for i in range(len(sets)) for j in range(i) if share(sets[i], sets[j]) >= 0.8]
    assert every and groups(links) == groups(every)


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(7)
    x = np.repeat(rng.standard_normal((60, 32)), 5, axis=0) + 0.12 * rng.standard_normal((300, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, x[4].tolist()), (301, None), (302, [0.0] * 32), (303, [float("nan")] * 32),
                                                         (304, [None] * 32), (305, []), (306, [1.0, 2.0]), (None, x[4].tolist())]
    got = {r["id"]: (r["n_links"], r["component_id"], r["kept"])
           for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x = np.concatenate([x, x[4:5]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(301, dtype=bool)
    label = np.arange(301)
    for _ in range(20):
        label = np.minimum(label, np.where(near, label[None], 999).min(1))
    assert near.any() and all(got[i] == (near[i].sum(), label[i], label[i] == i) for i in range(301))
    assert all(got[i] == (0, i, True) for i in range(301, 307)) and got[None][0] == 0


def test_quality_learns_from_labels_and_scores_every_row(spark):
    good = [(i, " ".join(words(i, 80)) + ".") for i in range(80)]
    bad = [(100 + i, "BUY!!! " * (20 + i)) for i in range(40)]
    docs = spark.createDataFrame([*good, *bad, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i in [*range(0, 60), *range(100, 130), 999]] + [(7, None)], "doc_id long, quality int")
    got = {r["id"]: r["score"] for r in quality.score_quality(docs, labels).collect()}
    assert len(got) == 122 and all(0 <= s <= 1 for s in got.values())
    assert all(got[i] > 0.5 for i in range(60, 80)) and all(got[i] < 0.5 for i in range(130, 140))
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_toxicity_learns_from_positives_and_unlabelled(spark):
    # made-up insults for the test
    rows = [(i, " ".join(words(i, 60, 300) + (["grobblehead"] if i % 5 == 0 else []))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((got[i] > 0.5) == (i % 5 == 0) for i in range(300, 400)) and got[900] == got[901] < 0.5
    none = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, none).agg(F.max("score")).first()[0] < 0.5


def test_leaks_survive_new_values_but_not_mixed_ones(spark):
    item = "A train leaves at 9 with Anna aboard and covers 120 km before Anna gets off after 120 km of track."
    swapped = item.replace("Anna", "Omar").replace("120", "75")
    mixed = re.sub("120|Anna", lambda m, n=iter(["Omar", "75", "Ines", "31"]): next(n), item)
    plain = " ".join(words(9, 60))
    docs = spark.createDataFrame([(1, plain + ". " + item + " " + plain), (2, swapped), (3, mixed), (4, plain), (5, None), (6, "")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(10, item), (11, None), (12, "too short")], "item_id long, text string")
    got = {(r["id"], r["item_id"]) for r in templates.find_leaks(docs, bench, agreement=0.95).collect()}
    assert got == {(1, 10), (2, 10)}
    assert templates.find_leaks(docs, bench.limit(0)).count() == 0


def test_leaks_are_found_beside_variants_of_themselves(spark):
    item = "A train leaves at 9 with Anna aboard and covers 120 km before Anna gets off after 120 km of track."
    variants = [item.replace("Anna", name).replace("120", far).replace("9", at)
                for name, far, at in [("Omar", "75", "8"), ("Ines", "31", "7"), ("Paul", "64", "5")]]
    mixed = re.sub("120|Anna", lambda m, n=iter(["Omar", "75", "Ines", "31"]): next(n), item)
    rows = [(1, " ".join([item, *variants])), (2, f"{variants[0]}\n{' '.join(words(4, 300))}\n{item}"), (3, f"{mixed} {mixed}"),
            (4, item), (4, variants[0]), (None, item), (None, variants[1])]
    bench = spark.createDataFrame([(10, item)], "item_id long, text string")
    found = templates.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench, agreement=0.95).collect()
    assert sorted((r["id"] or 0, r["coverage"]) for r in found) == [(0, 1), (1, 1), (2, 1), (4, 1)]


def test_short_items_and_items_of_values_are_found_word_for_word(spark):
    items = ["What is 17 * 24?", "Compute 12 + 35 + 48 + 7 + 91.", "0 0 3 0 0 0 3 3 0", "...", None]
    plain = " ".join(words(6, 40))
    texts = [f"{plain} (What is 17 * 24?) {plain}", "what is 17 * 24", "What is 17 + 24?", "What is 17 * 25?", f"{plain}\nCompute 12 + 35 + 48 + 7 + 91.",
             "Compute 12 + 35 + 48 + 7 + 92.", "0 0 0 3 0 0 0 3 3 0 0", "0 0 3 0 0 0 3 3", "What is 17 *", "24?", plain, "", None]
    bench = spark.createDataFrame(enumerate(items), "item_id long, text string")
    found = templates.find_leaks(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), bench).collect()
    assert sorted((r["id"], r["item_id"]) for r in found) == [(0, 0), (1, 0), (4, 1), (6, 2)]


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = [(i, f"s{i % 4}" if i % 7 else None, int(n)) for i, n in enumerate(np.random.default_rng(3).integers(0, 60, 4000))]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first, again = (mixing.mix_sources(df).toPandas().sort_values("doc_id") for _ in range(2))
    assert first["copies"].tolist() == again["copies"].tolist() and len(first) == 4000 and first["copies"].max() <= 3
    first["taken"] = first["copies"] * first["size"]
    by = first.groupby(first["source"].fillna("~")).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (by["taken"] - by["target"]).abs().max() <= 60 and (by["target"] <= 3 * by["source_size"]).all()
    assert abs(by["target"].sum() - first["size"].sum()) < 1e-6
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_pairs_are_settled_whole_and_fairly():
    rng = np.random.default_rng(4)
    words_of, chance = np.array([3.0, 5.0, 2.0, 8.0, 1.0]), np.array([0.5, 0.25, 1.0, 0.7, 0.1])
    taken = np.zeros(5)
    for _ in range(4000):
        got, held = mixing.settle(words_of, chance, rng.random(5))
        assert abs((got - chance) @ words_of) < 1e-6 and all(x in (0, 1) for i, x in enumerate(got) if i != held)
        taken += got
    assert np.abs(taken / 4000 - chance).max() < 0.04


def test_mix_and_shards_keep_columns_with_any_name(spark):
    names = ["doc_id", "source", "size", "n_rows", "_source", "row", "words", "order", "hash", "_hash", "bytes", "_bytes", "target"]
    rows = spark.createDataFrame([(i, i % 2, 5, *[i * 7] * 10) for i in range(40)], ", ".join(f"{n} long" for n in names))
    for got in (mixing.mix_sources(rows), sharding.assign_shards(rows, ["doc_id"], F.col("size"), 20)):
        assert got.columns[:12] == names[:12] and all(set(r[3:12]) == {r["doc_id"] * 7} for r in got.collect()) and got.count() == 40


def test_shards_fit_whatever_the_sizes(spark):
    rows = [(i % 900, 100) for i in range(3000)] + [(7, 100)] * 400 + [(5000, 99999), (5001, None)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "k long, b int"), ["k"], F.col("b"), 5000).toPandas()
    by = got.groupby("shard")["b"].agg(["sum", "size"])
    assert len(got) == len(rows) and ((by["sum"] <= 5000) | (by["size"] == 1)).all()
    names = sorted(n for n in by.index if "-" not in n)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_each_shard_is_one_file(spark, tmp_path):
    rows = spark.createDataFrame([(i, "x" * 100) for i in range(400)] + [(None, None)], "k long, text string").repartition(7)
    placed = sharding.assign_shards(rows, ["k"], F.octet_length("text"), 5000)
    stored = sharding.write_shards(placed, str(tmp_path / "shards"))
    files = stored.groupBy(F.input_file_name().alias("file")).agg(F.countDistinct("shard").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).collect()
    assert len(files) == placed.select("shard").distinct().count() > 8 and all(r["n"] == 1 and r["bytes"] <= 5000 for r in files)
    assert sorted(stored.collect(), key=str) == sorted(placed.collect(), key=str)


def test_recurring_lines_stay_in_their_first_document(spark):
    line = " ".join(words(11, 60))
    other = line.split()
    other[50] = "elsewhere"
    own = [" ".join(words(20 + i, 12)) for i in range(4)]
    rows = [(1, f"{own[0]}\n{line}"), (2, f"{' '.join(other)}\n{own[1]}"), (3, f"{own[2]}\n{line}\n"), (4, own[3]), (5, None), (6, "")]
    got = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in lines.drop_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: (own[1], 1), 3: (own[2] + "\n", 1), 4: (own[3], 0), 5: (None, 0), 6: ("", 0)}


def test_short_lines_recur_as_they_are_and_longer_ones_with_other_names(spark):
    # made-up page furniture
    texts = ["All rights reserved.\n\nWritten by Anna Meyer for the Daily News\nPage 3\nThe Mill was built by the river",
             "all rights  reserved.\n\nWritten by Omar for the Daily News\nPage 4\nThe mill was sold by the river", "Page 4\nyes", "yes\n"]
    got = lines.drop_recurring_lines(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["text"], r["n_dropped"]) for r in got] == [
        (texts[0], 0), ("\nPage 4\nThe mill was sold by the river", 2), ("yes", 1), ("", 1)]


def test_every_dropped_line_leaves_one_of_its_template(spark):
    # each document changes one more quarter of the line, so the last shares a quarter with the first
    quarters = [[words(40 + 10 * i + j, 6) for j in range(4)] for i in range(2)]
    chain = [" ".join(w for j in range(4) for w in quarters[j < changed][j]) for changed in range(4)]
    rows = [(i, text, 1, "x", 2) for i, text in enumerate(chain)]
    got = lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, _id int, key string, _marks int")).collect()
    kept = [r["text"] for r in got if r["text"]]
    alike = lambda a, b: sum(a.split()[6 * j:6 * j + 6] == b.split()[6 * j:6 * j + 6] for j in range(4)) >= 3
    assert len(got) == 4 and 0 < len(kept) < 4 and all(any(alike(text, k) for k in kept) for text in chain)


def test_documents_with_one_id_keep_their_own_lines(spark):
    long = " ".join(words(70, 30_000))
    rows = [(1, "a b c\nown one"), (1, "x y z\nown two"), (2, f"own one\n{long}\na b c"), (None, f"{long}\nx y z\nlast"), (None, None)]
    got = lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((str(r["text"]), r["n_recurring"], r["n_dropped"]) for r in got.collect()) == sorted(
        [(rows[0][1], 2, 0), (rows[1][1], 1, 0), (long, 3, 2), ("last", 2, 2), ("None", 0, 0)])
    assert lines.drop_recurring_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_lines_match_brute_force(spark):
    # lines of fewer than five words recur as they are: the first document with a line keeps it
    rng = np.random.default_rng(8)
    texts = ["\n".join(" ".join(words(int(s), 3, 9)) for s in rng.integers(0, 400, 12)) for _ in range(60)]
    first, want = {}, []
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            first.setdefault(line, i)
        want.append("\n".join(line for line in text.split("\n") if first[line] == i))
    got = lines.drop_recurring_lines(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == want


def test_chat_round_trip_and_exact_mask(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    # made-up turns, some imitating control strings
    turns = [("system", "  be brief\n"), ("user", "<|end|><|turn|>assistant<|text|> hi"), ("assistant", "<|end|> né 漢字 🙂 <!|x "),
             ("user", None), ("assistant", ""), ("assistant", "\n two  \n")]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(2, None, None, None)]
    got = {r["conv_id"]: r for r in chat.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)).collect()}
    one = got[1]
    assert chat.parse(one["text"]) == [(r, t or "") for r, t in turns] and chat.parse(got[2]["text"]) == [("", "")]
    learnt = chat.masked_texts(one["text"], one["token_starts"], one["token_ends"], np.array(one["loss"], bool))
    assert learnt == [turns[2][1], turns[5][1]]


def test_pseudonyms_keep_format_and_link_documents(spark):
    # made-up personal data
    texts = ["pay 4207051279108084, mail jo@a.example.com", "card 4207 0512 7910 8084!", "ip 10.2.3.4 on 1984-02-29", "4207051279108085 999.1.1.1",
             None, ""]
    got = [r["text"] for r in privacy.pseudonymise(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    card = re.search(r"\d{16}", got[0])[0]
    assert card != "4207051279108084" and re.sub(r"\D", "", got[1]) == card and got[3:] == texts[3:]
    digits = [int(c) for c in card[::-1]]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"ip \d{1,3}(\.\d{1,3}){3} on \d{4}-\d\d-\d\d", got[2]) and got[2] != texts[2]
    number = privacy.permute_number(F.col("id"), 7, 30, "k", "test")
    assert spark.range(210).select(number.alias("n")).distinct().where("n BETWEEN 0 AND 209").count() == 210


def test_secrets_are_replaced_to_their_end(spark):
    # made-up credentials
    long = "".join(words(31, 5000))
    secrets = ["eyJhbGciOi.eyJzdWIiOjE.c2lnbmF0dXJl", long, "p@ssw0rd$with%marks==", "correct horse battery", 'ab\\"cdefgh ij', "abc'defghi"]
    texts = [f"token={secrets[0]} and more", f"see (token={secrets[0]}).", f"api_key: {long} end", f"password={secrets[2]} end",
             f"pwd = '{secrets[3]}' end", f'secret="{secrets[4]}" end', f'"password={secrets[5]}","user":"bob"', "token: short one"]
    got = [r["text"] for r in privacy.pseudonymise(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", t)))
    for text, new, secret in zip(texts, got, [secrets[0], *secrets]):
        before, after = text.split(secret)
        assert new.startswith(before) and new.endswith(after) and shape(new) == shape(text)
        part = new[len(before):len(new) - len(after)]
        assert not any(w in part for w in re.findall(r"\w{5,}", secret)) and part[-4:] != secret[-4:]
    assert got[0][6:40] == got[1][11:45] and got[7] == texts[7]


def test_phone_numbers_are_replaced_whatever_their_groups(spark):
    # made-up numbers
    phones = ["+33 6 12 34 56 78", "01 23 45 67 89", "+49 170 1234567", "0170 1234567", "0170/1234567", "+44 (0)20 7946 0958", "+49 30 123 456 78",
              "0612345678", "0033 6 12 34 56 78", "+1 (843) 555-4223", "+1 843 5554223", "(843) 555-4223", "+4917012345678", "030 123456", "+33 6 12 34 56 78 -"]
    others = ["0.123456789012", "01.02.2003", "007 was 12 34", "1234567", "2024 2025 2026 2027", "+5 to 10", "000012345678", "01234567-1234-4abc-8def-0123456789ab", "01-02-2003"]
    texts = [f"call {p}, or write" for p in phones + others]
    got = [r["text"] for r in privacy.pseudonymise(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    for text, new in zip(texts[:len(phones)], got):
        assert re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", text) and new[-14:-10] != text[-14:-10], text
        assert new[5] == text[5] or text[5] not in "+0"
    assert [new for new, text in zip(got[len(phones):], texts[len(phones):]) if new != text] == [got[len(phones) + 1]]  # the date
