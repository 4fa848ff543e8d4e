"""Operators on texts against plain Python versions, with odd rows. All texts are made up for these tests."""

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsentry.llm import host_rules, jaccard, licenses, lines, mixing, passages, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, slot int, row string, id long, size int, part int"


def _texts() -> list[str | None]:
    """Random texts with copies, edited copies, shared lines and extreme cases."""
    chance = random.Random(4)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "Mi", "été", "zu") for b in ("ra", "ne", "to", "ß", "pi", "sh")]

    def line(n: int) -> str:
        return " ".join(chance.choice(vocabulary) + str(chance.randrange(40)) for _ in range(n))

    shared = [line(12) for _ in range(3)]
    texts = ["\n".join([line(9) for _ in range(6)] + chance.sample(shared, 1)) for _ in range(25)]
    for text in texts[:10]:
        words = text.split(" ")
        for edits in (0, 1, 2, 5):
            copy = list(words)
            for _ in range(edits):
                copy[chance.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    return texts + [None, "", " \n\t ", "one", "one two three", "One two THREE", "a b c d", "a b c d e", "x " * 3000, "x\n" * 50,
                    shared[0], f"  {shared[0].upper()}\r\n", line(4000)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else f"host{i % 3}", 1, "r", -1, 2, 3) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_jaccard_groups_match_all_pairs(docs, texts, empty):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.duplicate_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 20
    assert jaccard.duplicate_groups(empty).count() == 0


def test_jaccard_with_repeated_rows_and_null_ids(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f"), (5, None)]
    found = jaccard.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(tuple(r) for r in found) == {(None, 2, None): 1, (3, 2, 2): 2, (2, 2, 2): 1, (5, 0, 5): 1}


def test_repeated_lines_are_dropped(docs, texts, empty):
    def key(line: str) -> str:
        return line.strip(SPACES).translate(LOWER)

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in texts.items():
        own = (text or "").split("\n")
        stay = [x for x in own if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        want[i] = (len(own), len(own) - len(stay), "\n".join(stay))
    out = lines.drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"] or "") for r in out.collect()} == want
    assert sum(w[1] for w in want.values()) > 10
    assert lines.drop_repeated_lines(empty).count() == 0


def test_text_measures(docs, texts, empty):
    found = {r["doc_id"]: r for r in host_rules.judge_documents(docs).collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) for d in range(3) if windows[tuple(words[k : k + 3])] > 1}
        rows = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(rows) - len(set(rows)), len(repeated)), i
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["kept"] and r["base_failed"])
    assert host_rules.judge_documents(empty).count() == 0


def test_bad_host_loses_its_good_documents(spark):
    """Many failures refuse a host; a small host with one failure is drawn to the average and stays."""
    good = " ".join(f"w{k}" for k in range(60))
    rows = [(i, good if i % 10 == 0 else "short", "bad") for i in range(100)]
    rows += [(100 + i, good, f"good{i % 9}") for i in range(200)] + [(400, "short", "small"), (401, good, "small")]
    judged = host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r["doc_id"] for r in judged.where("kept").collect()}
    assert kept == {*range(100, 300), 401}


def test_single_documents_are_judged_by_the_average(spark):
    """Hosts of one document each: those with many symbols stay, since all hosts together are good."""
    good = " ".join(f"w{k}" for k in range(60))
    rows = [(i, good if i < 200 else good + " #" * 60, f"host{i}") for i in range(220)]
    judged = host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert judged.where("kept").count() == 220


@pytest.mark.parametrize("hosts", [
    [(100, 90), (22, 0), (30, 1), (2, 1), (1, 1)], [(1, 1), (1, 0), (1, 0)], [(5, 5)], [(40, 10), (80, 21), (60, 14)], [(1000, 3), (10, 9), (500, 480)]])
def test_host_rates_match_plain_python(spark, hosts):
    total, failures = (sum(h[k] for h in hosts) for k in (0, 1))
    mean = failures / total
    chance, others = mean * (1 - mean), len(hosts) - 1
    beyond = sum(n * (k / n - mean) ** 2 for n, k in hosts) - chance * others
    room = chance * (total - sum(n * n for n, _ in hosts) / total - others)
    weight = min(max(room / beyond - 1, 5), 10_000) if beyond > 0 and room > 1e-9 else 10_000
    table = spark.createDataFrame([(str(i), *h) for i, h in enumerate(hosts)], "host string, n long, failures long")
    found = {int(r["judged_host"]): r["host_rate"] for r in host_rules.host_rates(table).collect()}
    assert found == pytest.approx({i: (k + mean * weight) / (n + weight) for i, (n, k) in enumerate(hosts)})


def test_mixing_keeps_columns_of_any_name(spark):
    names = ["before", "row", "file", "position", "first", "slice", "hash", "copy", "block", "place"]
    table = spark.createDataFrame([(i, f"s{i % 3}", 5, *["own"] * 10) for i in range(50)],
                                  "doc_id long, source string, tokens long, " + ", ".join(f"{n} string" for n in names))
    mixed = mixing.mix_sources(table)
    assert mixed.columns == ["doc_id", "source", "tokens", *names[:7], "copy", "block", "place"]
    assert mixed.where("before = 'own' and first = 'own' and copy >= 0").count() >= 50


def test_mixing_reads_all_and_evens_out(spark, empty):
    rows = [(i, "big" if i < 800 else "small" if i < 990 else None, 10) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    mixed = mixing.mix_sources(table, max_repeats=3.0, block_tokens=2000).collect()
    readings = Counter(r["doc_id"] for r in mixed)
    assert set(readings) == set(range(1000)) and max(readings.values()) == 3
    assert all(readings[i] == 1 for i in range(800)) and all(readings[i] == 3 for i in range(990, 1000))
    blocks = defaultdict(Counter)
    for r in mixed:
        blocks[r["block"]][r["source"]] += r["tokens"]
    last = max(blocks)
    shares = [blocks[b]["big"] for b in blocks if b < last]
    assert len(shares) >= 3 and max(shares) - min(shares) <= 20
    assert mixing.mix_sources(empty.withColumn("tokens", F.lit(1))).count() == 0


def test_mixing_exponent_meets_the_entropy(spark):
    import numpy as np

    tokens = np.array([1000.0, 300, 50, 7])
    sources = spark.createDataFrame([(int(t),) for t in tokens], "tokens long")
    exponent = mixing.mixing_exponent(sources, max_repeats=1e9, target_entropy=0.9)
    weights = tokens**exponent / (tokens**exponent).sum()
    assert abs(-(weights * np.log(weights)).sum() / np.log(4) - 0.9) < 1e-4


def test_licence_notices():
    """Exact wording decides between templates that differ in a single word."""
    def found(text: str) -> list[tuple[str, str]]:
        return [(n[2], text[n[0] : n[1]]) for n in licenses.notices(text)]

    text = "Some words.\nReleased under the MIT license\nmore, and licensed under CC BY-NC 4.0. The end."
    assert found(text) == [("MIT", "Released under the MIT license"), ("CC-BY-NC-4.0", "licensed under CC BY-NC 4.0")]
    assert found("This work is licensed under the GNU General Public License, version 2.")[0][0] == "GPL-2.0"
    assert found("I lost my driving license in the Apache valley.") == [] and found("") == []


def test_licence_notices_beside_others():
    """A notice is found whatever other licences the words around it resemble."""
    lesser = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
              "Public License as published by the Free Software Foundation; either version 2.1 of the License.")
    for text in (f"Released under the MIT License. {lesser}", f"{lesser} Released under the MIT License."):
        assert [text[n[0] : n[1]] for n in licenses.notices(text) if n[2] == "MIT"] == ["Released under the MIT License"]
    text = "This is the work of many. This work is licensed under the GNU Lesser General Public License, version 2, and CC BY 4.0."
    assert "GPL-2.0" not in [n[2] for n in licenses.notices(text)]
    # One added word, and words of the notice both before and after it.
    text = "Under the public license, work is permitted. This work is licensed under the GNU General Public License, strictly version 3. This is the version."
    assert [(text[n[0] : n[1]], *n[2:3], *n[4:]) for n in licenses.notices(text)] == [
        ("This work is licensed under the GNU General Public License, strictly version 3", "GPL-3.0", [], ["strictly"])]


def test_many_notices_in_one_text():
    """A third-party notice file: the work grows with its length, and no notice at the edge of a window is lost."""
    permission = next(t for name, t in licenses.TEMPLATES if name == "MIT" and len(t) > 400)
    parts = [f"Part {k}. {permission}" if k % 3 else f"Part {k}. Licensed under the MIT License." for k in range(600)]

    def seconds(n: int) -> float:
        began = time.process_time()
        assert [n[2] for n in licenses.notices(" ".join(parts[:n]))] == ["MIT"] * n
        return time.process_time() - began

    seconds(10)
    assert seconds(600) < 3 * seconds(300) + 1


def test_standard_licence_notices():
    def found(text: str) -> list[str]:
        return [n[2] for n in licenses.notices(text)]

    gnu = ("Frob is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n"
           "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.")
    assert found(gnu.format("", 3)) == ["GPL-3.0"] and found(gnu.format("", 2)) == ["GPL-2.0"]
    assert found(gnu.format("Lesser ", "2.1")) == ["LGPL-2.1"] and found(gnu.format("Affero ", 3)) == ["AGPL-3.0"]
    assert found("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.") == ["MPL-2.0"]
    assert found("The text is licensed under a Creative Commons Attribution 4.0 International License.") == ["CC-BY-4.0"]
    assert found("licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License") == ["CC-BY-SA-3.0"]
    around = "some plain words that say nothing about it " * 10
    for name, template in licenses.TEMPLATES:
        assert [(n[2], *n[4:]) for n in licenses.notices(f"{around}{template} {around}")] == [(name, [], [])]


def test_licence_scan_of_odd_rows(spark, empty):
    rows = [(1, None), (2, ""), (3, "Licensed under CC BY 4.0."), (3, "Licensed under CC BY 4.0."), (None, "word " * 20_000 + "Licensed under CC BY 4.0.")]
    out = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r["doc_id"] for r in out) == {3: 2, None: 1} and {r["license"] for r in out} == {"CC-BY-4.0"}
    assert licenses.find_notices(empty).count() == 0


def _labelled(n: int) -> list[tuple[int, str, int, int]]:
    """Made-up texts: insults with an invented stem are toxic, shouted repetition is of low quality."""
    chance = random.Random(8)
    out = []
    for i in range(n):
        words = [f"{chance.choice('bdfgklm')}{chance.choice('aeiou')}{chance.choice('nrst')}{chance.choice('aeiou')}" for _ in range(150)]
        toxic, good = int(i % 5 == 0), int(i % 4 != 0)
        for _ in range(4 * toxic):
            words[chance.randrange(150)] = "zorgblat" + chance.choice(["er", "ing", "s", "o"])
        text = " ".join(words)
        out.append((i, text if good else (text.upper()[:200] + "!! ") * 4, toxic, good))
    return out


@pytest.mark.parametrize("module,label", [(toxicity, "toxic"), (passages, "quality")])
def test_classifiers_on_held_out_rows(spark, module, label):
    df = spark.createDataFrame(_labelled(600), "doc_id long, text string, toxic int, quality int")
    model = module.fit(df.where("doc_id < 400").select("text", label))
    held = df.where("doc_id >= 400")
    scores = {r["doc_id"]: r["score"] for r in module.score(held, model).collect()}
    right = sum((scores[r["doc_id"]] >= 0.5) == bool(r[label]) for r in held.collect())
    assert right >= 195

    odd = spark.createDataFrame([(1, None), (1, None), (None, ""), (4, "w " * 300_000)], "doc_id long, text string")
    assert [0 <= r["score"] <= 1 for r in module.score(odd, model).collect()] == [True] * 4
    assert module.score(odd.limit(0), model).count() == 0
    untaught = module.fit(df.limit(0).select("text", label))
    assert module.score(held, untaught).count() == 200


def test_lexicon_votes_without_labels(spark):
    model = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    rows = spark.createDataFrame([(1, "what a stupid, pathetic clown"), (2, "a calm remark")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(rows, model).collect()}
    assert scores[1] > 0.5 > scores[2]


def test_an_insult_never_seen_alone_decides_alone():
    """Made-up votes: two voters always fire together on toxic rows, a third never fires."""
    votes = np.zeros((500, 3))
    votes[:60, :2] = 1
    weights, bias = toxicity._train(votes, toxicity.infer_labels(votes, 0.12))
    assert weights[0] + bias > 0 and weights[1] + bias > 0 > weights[2] + bias
