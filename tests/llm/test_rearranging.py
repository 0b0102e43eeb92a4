"""Fill-in-the-middle examples, shuffled shards and repaired conversations.  All rows are made up."""

import random
import re
from collections import Counter
from functools import cache
from hashlib import sha256

import numpy as np
import pytest

from featuremill.llm import middles, repair, shards
from featuremill.llm.storage import stored

ODD_TEXTS = [None, "", "a", "<", "héé 日本語 text", "<P>holds a marker", "<<S", "S>M><P", "x" * 3_000_000, "same", "same", " \n\t"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD_TEXTS + [f"text {i} " + "ü<" * (i % 7) for i in range(300)]
    rows = [(i, t, "f", 1) for i, t in enumerate(texts)] + [(None, "no id", "f", 1), (5, "repeated id", "f", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)


def expected_example(doc_id, text):
    """The output by slicing a string."""
    text = text or ""
    h = [int(sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_slices_and_are_undone(docs):
    rows = middles.restored_texts(middles.middle_examples(docs)).collect()
    assert Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.text) for r in rows) == Counter(
        (d.doc_id, len(d.text or ""), *expected_example(d.doc_id, d.text), d.text or "") for d in docs.collect())
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_no_examples_of_an_empty_table(docs):
    assert middles.restored_texts(middles.middle_examples(docs.limit(0))).collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 97, 4096, 100_003])
def test_permutation_and_its_inverse(size):
    permutation = shards.RowPermutation(size, seed=7)
    rows = np.arange(size)
    places = permutation.apply(rows)
    assert np.array_equal(np.sort(places), rows) and np.array_equal(permutation.invert(places), rows)
    if size > 1000:
        assert abs(np.corrcoef(rows, places)[0, 1]) < 0.1
        assert not np.array_equal(places, shards.RowPermutation(size, seed=8).apply(rows))


def test_shards_hold_every_row_once(spark, docs, tmp_path):
    table = stored(docs, "shard-input")
    out = shards.write_shards(table, f"{tmp_path}/a", 7, file_rows=10)
    rows = out.collect()
    assert Counter((r.doc_id, r.text, r.form, r.n) for r in rows) == Counter(tuple(d) for d in docs.collect())
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    # The same files give the same shards, however they are read.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        again = shards.write_shards(table, f"{tmp_path}/b", 7).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))


def test_shards_of_odd_tables(spark, docs, tmp_path):
    assert shards.write_shards(stored(docs.limit(0), "no-rows"), f"{tmp_path}/none", 3).collect() == []
    with pytest.raises(ValueError, match="slot"):
        shards.write_shards(docs.withColumnRenamed("n", "slot"), f"{tmp_path}/clash", 3)


def plain_repair(turns):
    """Cheapest (cost, edits), trying every edit everywhere; turns are (role initial, fault)."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i, last, inserted):
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        given = "a" if last == "u" else "u"
        if inserted < 3:
            cost, edits = best(i, given, inserted + 1)
            options.append((5 + cost, "I" + edits))
        if i < len(turns):
            role, fault = turns[i]
            extra = 5 if fault == "truncated" else 0
            moves = [("D", 2, last)]
            if fault not in ("blank", "duplicate"):
                moves += [("K", extra, role)] * (role in follows[last]) + [("R", 1 + extra, given)]
            for letter, price, after in moves:
                cost, edits = best(i + 1, after, 0)
                options.append((price + cost, letter + edits))
        return min(options, default=(1 << 30, ""))

    return best(0, "", 0)


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(5)
    codes = {None: 0, "truncated": repair.TRUNCATED, "blank": repair.UNFIT}
    for _ in range(3000):
        turns = tuple((rng.choice("suuaaax"), rng.choice([None, None, None, *codes])) for _ in range(rng.randrange(12)))
        coded = bytes("xsua".index(role) + codes[fault] for role, fault in turns)
        assert repair.cheapest_edits(coded) == plain_repair(turns), turns


SAID = ["Hello there.", "Hello there.", "cut off", "", " \n", "Well!  ", "Why?", None]


def test_repair_of_whole_conversations(spark):
    rng = random.Random(3)
    rows = [(c if c else None, rng.choice([None, *range(9)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
             rng.choice(SAID), "extra") for c in range(60) for _ in range(rng.randrange(1, 14))]
    rows += [(500, i, ("user", "assistant")[i % 2], f"turn {i}.", "extra") for i in range(3000)]  # one long, sound conversation
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(5)
    listed = spark.createDataFrame([(777,), (500,)], "conv_id long")
    found = {r.conv_id: r for r in repair.repair_report(table, listed).collect()}
    assert set(found) == {r[0] for r in rows} | {777}
    for conv_id, report in found.items():
        turns = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == conv_id))
        faults, seen = [], set()
        for _, _, role, text in turns:
            end = text.strip(" \t\n\x0b\x0c\r")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
            seen.add((role, text))
        initials = [t[2][:1] or "x" for t in turns]
        if len(turns) < 100:
            assert (report.cost, report.audit) == plain_repair(tuple(zip(initials, faults, strict=True)))
        numbers = {t[1] for t in turns if t[0]}
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (report.blank, report.duplicate, report.truncated) == tuple(map(faults.count, repair.FAULTS))
        assert report.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials[:-1], initials[1:], strict=True))
        repaired, left = [], iter(turns)
        for edit in report.audit:
            speaker = "assistant" if repaired and repaired[-1].startswith("u") else "user"
            turn = None if edit == "I" else next(left)
            if edit != "D":
                repaired.append(f"{turn[2] if edit == 'K' else speaker}:{turn[3] if turn else ''}")
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r in repaired))
        assert report.repaired_sha256 == sha256("\n".join(repaired).encode()).hexdigest()
    assert (found[500].cost, found[500].audit) == (0, "K" * 3000)


def test_repair_of_an_empty_table(spark):
    assert repair.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
