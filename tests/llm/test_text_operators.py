"""Operators on texts against plain versions of what they compute.  All rows are made up."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featuremill.llm import chat, decontamination, jaccard, katz, langid, mixing, quality, repeats, tokens, wavelet

SCHEMA = "doc_id long, text string, lang string, source string, score string"  # score clashes with results
WORDS = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu", "re") for b in ("lan", "dor", "fis", "gem", "Hup", "sée")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long, passage = prose(1, 3000), prose(2, 60)
    near = prose(3, 200).split()
    near[100] = "changed"
    return [long, prose(3, 200), prose(3, 200), " ".join(near), f"{prose(4, 50)} {passage} {prose(5, 40)}",
            f"{passage}\n{prose(6, 30)}", None, "", "  \n ", "two words", "Two  WORDS", "1234 !!", prose(7, 80), "日本語 " * 90]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", None if i % 5 == 0 else "big" if i % 3 else "small", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4]], SCHEMA).repartition(3)  # one row is repeated


def lowered_words(text):
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_similar_components(docs, texts):
    sets = {}
    for i, t in enumerate(texts):
        w = lowered_words(t)
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    root = {i: i for i in sets}
    for a, b in sorted(combinations(sets, 2)):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.similar_components(docs).collect()}
    assert found == {(i, len(s), root[i]) for i, s in sets.items()}


def test_tree_finds_every_pair_that_may_link():
    rng = np.random.default_rng(0)
    points = rng.poisson(3, (300, jaccard.GROUPS)).astype(np.uint16)
    points[150:] = points[:150]
    points[150:, 0] += 1
    sizes = points.sum(1, dtype=np.int64)
    labels = jaccard.tree_labels(points, sizes, 85)
    assert (labels[:150] == labels[150:]).all()


def test_repeated_passages(docs, texts):
    data = [(t or "").encode() for t in texts + [texts[4]]]
    seen = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    expected = []
    for i, t in enumerate(data):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        expected.append((i if i < len(texts) else 4, len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == sorted(expected)
    assert sorted(map(tuple, repeats.remove_repeats(docs, crowd=1).collect())) == sorted(expected)


def test_no_task_compares_all_texts_around_a_common_passage():
    keys = np.repeat(np.array([7, 8], np.uint64), [20_000, 3])
    state = repeats._compare_hashes("anchor", keys, np.arange(len(keys), dtype=np.uint64).tobytes(), b"")[0]
    compared = np.isin(state, (repeats.LEADING, repeats.OPEN))
    assert not compared[:20_000].any() and compared[20_000:].all()


def test_token_shards_hold_every_id(spark, docs, texts):
    tokenizer = Tokenizer.from_str(wavelet.tokenizer_file())
    start, expected = 0, []
    for i, t in sorted([*enumerate(texts), (4, texts[4])], key=lambda x: x[0]):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, wavelet.write_documents(spark, docs).collect())) == expected


def twins():
    """Two made-up words of 1,024 letters, each the other with a and b exchanged, that many simple hashes confuse."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_words_of_a_regular_build_are_told_apart(spark):
    docs = spark.createDataFrame([*enumerate(twins())], "doc_id long, text string")
    assert sorted(r.component_id for r in jaccard.similar_components(docs).collect()) == [0, 1]


@pytest.mark.parametrize("confused", [False, True])
def test_pieces_get_their_own_ids(monkeypatch, confused):
    if confused:  # every piece has one of two hashes
        monkeypatch.setattr(tokens, "word_hashes", lambda data, starts, ends: (ends - starts).astype(np.uint64) % np.uint64(2))
    encoder = tokens.PieceEncoder(wavelet.tokenizer_file())
    tokenizer = Tokenizer.from_str(wavelet.tokenizer_file())
    for texts in ([*twins(), "", prose(1, 50)], [prose(2, 60), " a  b", *twins()[::-1]], ["", ""]):
        data = [t.encode() for t in texts]
        ids, bounds = encoder.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [
            tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_wavelet_matrix_answers_without_decoding():
    values = np.random.default_rng(1).integers(0, 40, 1000).astype(np.uint16)
    matrix = wavelet.WaveletMatrix.build(values, 6)
    assert (matrix.decode() == values).all()
    assert [matrix.access(i) for i in range(0, 1000, 37)] == values[::37].tolist()
    assert matrix.count(7, 100, 900) == (values[100:900] == 7).sum()
    assert matrix.occurrences(7) == np.flatnonzero(values == 7).tolist()


def test_katz_scores(docs, texts):
    rows = docs.withColumn("held_out", F.col("doc_id").isin(12, 1))
    words = {i: [*lowered_words(t), "\0"] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in [*words.items(), (4, words[4])] if i not in (1, 12) for w in t)
    n, v = sum(counts.values()), len(counts)
    for r in katz.score_documents(rows).collect():
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (n + v + 1)) for w in own))
        assert r.score < 0


def test_passages_of_benchmark_items(spark):
    item = prose(20, 40)
    edited = item[:60] + "x" + item[61:100] + item[101:]
    docs = spark.createDataFrame([(1, f"{prose(21, 90)} {item.upper()} end"), (2, f"a {edited} b"), (3, prose(22, 400)),
                                  (4, None), (5, ""), (6, item[:-90])], "doc_id long, text string")
    indexes = decontamination.index_benchmark(
        spark.createDataFrame([(9, item), (8, "short"), (7, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, indexes).collect()} == {(1, 9), (2, 9), (6, 9)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, indexes).collect()} == {3, 4, 5}
    assert decontamination.find_leaks(docs, []).count() == 0
    assert decontamination.find_leaks(docs.where("false"), indexes).count() == 0


def fewest_edits(item: str, text: str) -> int:
    """Between an item and any part of a text, by the plain table of edit distances."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_edited_passages_as_by_plain_edit_distance():
    rng = random.Random(5)
    patterns = ["-" * 128, "=-" * 50, "-" * 40 + prose(30, 12)[:60], prose(31, 30)[:128], "abc " * 30, "a" * 20, "| x | " * 9]
    items = [p.lower().replace("é", "e") for p in patterns]
    index = decontamination.SegmentIndex.build([(i, np.frombuffer(t.encode(), np.uint8)) for i, t in enumerate(items)])
    texts = ["-" * 300, "- " * 100, "abc" * 60, "", "-"]
    for t in items * 20:
        edited = list(t)
        for _ in range(rng.randrange(7)):
            edited[rng.randrange(len(edited))] = rng.choice(["", "#", "-", "ab"])
        texts.append(rng.choice(["", "-" * 30, "lorem "]) + "".join(edited) + rng.choice(["", "-" * 99, " ipsum"]))
    found = index.search(np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)]))
    expected = {(k, i): fewest_edits(item, t) for k, t in enumerate(texts) for i, item in enumerate(items)}
    expected = {key: n for key, n in expected.items() if n <= index.edits[key[1]]}
    best: dict = {}
    for k, i, n, _ in found.tolist():
        best[k, i] = min(n, best.get((k, i), n))
    assert len(expected) > 40 and best == expected


def test_ruled_lines_of_a_million_characters():
    ruled = f"{prose(32, 20)} {'-' * 100} {prose(33, 20)}"
    index = decontamination.SegmentIndex.build([(1, np.frombuffer(ruled.lower().encode(), np.uint8))])
    text = "-" * 700_000 + ruled + "-" * 300_000
    data = np.frombuffer(text.encode(), np.uint8)
    tracemalloc.start()
    found = index.search(data, np.array([0, len(data)]))
    assert tracemalloc.get_traced_memory()[1] < 600e6
    tracemalloc.stop()
    assert set(found[:, 1]) == set(range(len(index.starts)))


def test_short_items_are_found_as_whole_words(spark):
    items = [(1, "Blue whale"), (2, "42"), (3, "?"), (4, " "), (5, "exactly 20 letters.."), (6, "été")]
    indexes = decontamination.index_benchmark(spark.createDataFrame(items, "item_id long, text string"))
    docs = spark.createDataFrame([(1, "a blue\twhale?"), (2, "blue whales 142"), (3, "(42)"), (4, "notexactly 20 letters..."), (5, ""),
                                  (6, "exactly 20 betters.."), (7, "42"), (8, "un été"), (9, "étés")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, indexes).collect()} == {(1, 1), (3, 2), (4, 5), (7, 2), (8, 6)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, indexes).collect()} == {2, 5, 6, 9}


def test_parts_of_benchmark_items_wherever_they_begin(spark):
    item = prose(23, 60)[:394]
    parts = [item[i:i + n] for n in (128, 135, 170) for i in range(len(item) - n + 1)]
    edited = [f"{p[:40]}#{p[41:90]}{p[91:]}" for p in parts if len(p) > 128]
    docs = spark.createDataFrame([(i, f"{prose(24, 9)} {p} {prose(25, 9)}") for i, p in enumerate(parts + edited)], "doc_id long, text string")
    indexes = decontamination.index_benchmark(spark.createDataFrame([(5, prose(26, 70)), (9, item)], "item_id long, text string"))
    assert decontamination.drop_leaks(docs, indexes).count() == 0
    assert {r.item_id for r in decontamination.find_leaks(docs, indexes).collect()} == {9}


def test_languages_by_held_out_accuracy(spark):
    rows = [(i, " ".join(random.Random(i).choices(words, k=12)), lang) for i in range(300)
            for lang, words in [(("aa", ["the", "wind", "house", "with"]), ("bb", ["der", "zwölf", "über", "nicht"]))[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("held_out", F.col("doc_id") >= 200)
    odd = spark.createDataFrame([(900, None, None, True), (901, "12 _ !", "aa", True)], docs.schema)
    found = {r.doc_id: r for r in langid.predict(docs.union(odd), langid.train(docs.where("not held_out"))).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows if i >= 200)
    assert found[900].lang_pred == found[901].lang_pred == "und"


def test_quality_by_held_out_accuracy(spark):
    rows = [(i, prose(i, 60) + (" grubbly" if i % 4 == 0 else ""), "xx", None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    model = quality.train(docs, labels)
    right = [r.accepted == (r.doc_id % 4 != 0) for r in quality.score_documents(docs, model).collect() if r.doc_id >= 400]
    assert np.mean(right) > 0.95
    assert quality.train(docs, labels.where("false")) is None
    assert quality.keep_good(docs, None).count() == 600


def test_quality_learns_from_few_labels_among_many_documents(spark):
    rows = [(i, prose(i, 30) + (" grubbly" if i % 4 == 0 else ""), "xx", None) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    model = quality.train(docs, labels, sample=400)
    right = [r.accepted == (r.doc_id % 4 != 0) for r in quality.score_documents(docs, model).collect() if r.doc_id >= 400]
    assert np.mean(right) > 0.95


def test_mixture_stays_within_a_block_of_its_weights(spark):
    rows = [(i, "x" * 100, "a" if i % 10 else None) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"a": 3, None: 1}
    placed = mixing.mix_sources(docs, weights, block_chars=1000).orderBy("mix_slot", "mix_offset").collect()
    assert sorted(r.doc_id for r in placed) == list(range(5000))
    taken = 0
    for slot in range(150):  # both sources still have blocks
        taken += next(r.source for r in placed if r.mix_slot == slot) == "a"
        assert abs(taken - 0.75 * (slot + 1)) < 1
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"a": 1})


def test_mixture_keeps_to_uneven_weights_over_many_blocks(spark):
    weights = {"a": 1 / 3} | {f"s{k}": (k + 1) ** 0.5 / 90 for k in range(19)}
    docs = spark.range(40_000).selectExpr("id as doc_id", "'x' as text", "if(id % 2 = 0, 'a', concat('s', id % 19)) as source")
    placed = mixing.mix_sources(docs, weights, block_chars=1).orderBy("mix_slot").toPandas()
    assert (placed.mix_slot == np.arange(40_000)).all()
    together = placed.source.to_numpy()
    together = together[:min(np.flatnonzero(together == k)[-1] for k in weights)]  # until a source runs out
    assert len(together) > 10_000
    for k, w in weights.items():
        share = w / sum(weights.values()) * np.arange(1, len(together) + 1)
        assert abs(np.cumsum(together == k) - share).max() < 1


def test_mixture_of_many_sources_has_one_slot_a_block(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "'x' as text", "if(id < 1000, 'big', concat('site', id)) as source")
    assert sorted(r.mix_slot for r in mixing.mix_sources(docs, block_chars=1).collect()) == [*range(2000)]


def test_mixture_keeps_columns_of_any_name(spark):
    names = ["_n", "_slots", "_run", "_source", "c0", "slots", "mix_slot", "_order", "a.b"]
    docs = spark.range(300).selectExpr("id as doc_id", "repeat('x', int(id)) as text", "concat('s', id % 3) as source",
                                       *(f"id + {k} as `{name}`" for k, name in enumerate(names)))
    ordered = mixing.in_mixture_order(docs)
    assert ordered.columns == docs.columns
    assert sorted(map(tuple, ordered.collect())) == sorted(map(tuple, docs.collect()))
    placed = mixing.mix_sources(docs, block_chars=1000)
    assert all(tuple(r)[3:9] == tuple(r.doc_id + k for k in range(6)) for r in placed.collect())
    by_place = [r.doc_id for r in mixing.mix_sources(docs).orderBy("mix_slot", "mix_offset", "doc_id").collect()]
    assert [r.doc_id for r in ordered.collect()] == by_place


def test_chat_round_trip(spark):
    said = "\\b </turn>\n<turn>user\n\\l ok"  # imitates control strings
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, "user", None), (1, 3, "assistant", "b"), (1, 4, "user", "c"),
            (2, 0, "us\ner", ""), (None, 0, None, "d")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(conversations).collect()}
    for conv in (1, 2, None):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        loss = "".join(t for role, t in own if role == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert jaccard.similar_components(none).count() == repeats.remove_repeats(none).count() == 0
    assert katz.score_documents(none.withColumn("held_out", F.lit(False))).count() == mixing.mix_sources(none).count() == 0
    assert wavelet.write_documents(spark, none).count() == quality.score_documents(none, None).count() == 0
    assert langid.predict(none.withColumn("held_out", F.lit(False)), langid.train(none)).count() == 0
    assert chat.expand_replies(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
