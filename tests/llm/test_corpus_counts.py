"""Collocations, sequence files and tokenizer alignment against plain Python versions. All texts are made up for these tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowsentry.llm import alignment, phrases, sequences

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [
    None, "", " ", "  ", "a ", " a", "a  b", "tab\tand \n newline\n", " hard  space ", "<|endoftext|> and <s>x</s> <0x41>",
    "lower one eighth ▁ block", "▁x", "é ́ Ⅷ 中文 \U0001f600\U0001f600", "nul\x00 \x1c sep", "x" * 3000, " " * 2000 + "end", "It's I'LL we've  'd",
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(12)
    letters = "aaeeiostnr.,'éß  \n-1"
    return ODD_TEXTS + ["".join(chance.choice(letters) for _ in range(chance.randrange(1, 400))) for _ in range(150)] + ["the same text"] * 5


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, "p", -1, "x", 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, path string, part long, hash string, start long").repartition(5)


def _expected_collocations(rows: list[tuple[str | None, str | None]], support: int, percent: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= percent * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("support,percent,top", [(20, 100, 2000), (3, 90, 40)])
def test_collocations_match_plain_counts(spark, support, percent, top):
    chance = random.Random(3)
    vocabulary = ["the", "The", "of", "a", "été", "ÉTÉ", "x1", "New", "york", "city", "is", "-"]

    def text() -> str:
        words = [chance.choice(vocabulary) if chance.random() < 0.9 else "new  york\tcity hall" for _ in range(chance.randrange(60))]
        return "".join(w + chance.choice([" ", " ", " ", "  ", ", ", ".", "\r\n", "\t"]) for w in words)

    rows = [(text(), chance.choice(["en", "en", "en", None, "fr"])) for _ in range(300)] + [("in the end", "en")] * 400
    rows += [(None, "en"), ("", "xx"), ("alone", "yy"), (" .,\n", None)]
    df = spark.createDataFrame([(*r, "r", 1) for r in rows], "text string, lang string, phrase string, n long").repartition(11)
    found = sorted(tuple(r) for r in phrases.collocations(df, support, percent, top).collect())
    assert found == _expected_collocations(rows, support, percent, top) and len(found) > 30
    assert phrases.collocations(df.limit(0), support).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    chance = random.Random(5)
    rows = [tuple(chance.randrange(10**13, 10**17) for _ in range(4)) for _ in range(50)] + [(3, 10**17 - 1, 3, 100)]
    rows = [(a, n, max(a, l), max(a, r)) for a, n, l, r in rows if 1000 * a * n < 10**38]
    df = spark.createDataFrame(rows, "a long, n long, l long, r long")
    found = df.select("*", phrases.cut_score(F.col("a"), F.col("n"), F.col("l"), F.col("r")).alias("score")).collect()
    assert [r["score"] for r in found] == [1000 * a * n // (l * r) for a, n, l, r in rows]


def test_sequence_files_return_every_document(spark, docs, texts, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    files = sequences.write_sequences(docs, str(tmp_path / "ids"), length=16).cache()
    found = sequences.read_documents(files).orderBy("doc_id").collect()
    assert [r["ids"] for r in found] == want
    start = 0
    for i, (r, ids) in enumerate(zip(found, want, strict=True)):
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids_crc32"]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)

    taken = []
    for r in files.orderBy("part").collect():
        file, n = sequences.open_sequences(r["path"])
        held = [sequences.sequence(file, k) for k in range(n)]
        assert all(len(ids) == len(mask) == 16 for ids, mask in held) and all(mask.true_count == 16 for _, mask in held[:-1])
        assert not held[0][0].flags.owndata and n > sequences.BATCH_SEQUENCES
        taken += [i for ids, mask in held for i in ids[: mask.true_count].tolist()]
    assert taken == [i for ids in want for i in ids]


def test_latin_words_need_only_merging():
    encoder = sequences.WordEncoder(tokenizer_file("word_bpe_49k.json"))
    words = [w for c in map(chr, range(33, 0x180)) for w in (c, f"a{c}b{c}.", f"{c},")]
    quick = [encoder._latin_ids(w) for w in words]
    assert sum(q is not None for q in quick) > 500
    for word, ids in zip(words, quick):
        assert ids in (None, encoder.tokenizer.encode(word, add_special_tokens=False).ids), word


def test_sequence_files_of_odd_tables(spark, tmp_path):
    rows = [(7, "b"), (None, "null id"), (7, "b"), (7, None), (-3, "first")]
    files = sequences.write_sequences(spark.createDataFrame(rows, "doc_id int, text string"), str(tmp_path / "a"))
    found = sequences.read_documents(files, with_ids=False).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, -3, 7, 7, 7] and sorted(r["n_tokens"] for r in found) == [1, 2, 2, 2, 3]
    empty = sequences.write_sequences(spark.createDataFrame([], "doc_id int, text string"), str(tmp_path / "b"))
    assert sequences.read_documents(empty).count() == 0


def _groups(text: str | None, first: Tokenizer, second: sentencepiece.SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    """Groups of ids by stepping through both sequences token by token."""
    if not text:
        return []
    encoded = first.encode(" " + text, add_special_tokens=False)
    letters = dict(zip(_byte_letters(), range(256)))
    a = [(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text))]
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
        return []
    groups, ends = [([], [])], [0, 0]
    sides = (iter(a), iter(b))
    for _ in range(len(a) + len(b)):
        side = int(ends[0] > ends[1] or (ends[0] == ends[1] and len(groups[-1][0]) > 0))
        token = next(sides[side])
        groups[-1][side].append(token[0])
        ends[side] += len(token[1])
        if ends[0] == ends[1]:
            groups.append(([], []))
    return groups[:-1]


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printed else next(others)) for b in range(256)]


def test_alignment_matches_single_steps(spark, docs, texts):
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    groups = [_groups(t, first, second) for t in texts]
    counts = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    found = alignment.align_documents(docs).orderBy("doc_id").collect()
    for i, (r, own) in enumerate(zip(found, groups, strict=True)):
        linked = [(counts[a[-1], b[-1]], b[-1]) for a, b in own]
        spelt = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert tuple(r) == (i, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own),
                            sum(n == highest[b] for n, b in linked), sum(n for n, _ in linked), spelt), texts[i]
    assert sum(not own for own in groups) == 4
    assert alignment.align_documents(docs.limit(0)).count() == 0


def test_pairs_are_numbered_without_gaps():
    keys = np.random.default_rng(1).choice(10**12, 5000, replace=False)
    index = alignment.PairIndex(np.concatenate([keys, keys[:100]]))
    assert sorted(index.find(keys).tolist()) == list(range(5000))
    assert (index.find(np.setdiff1d(np.arange(20_000), keys)) == -1).all()
    assert len(alignment.PairIndex(keys[:0]).find(keys)) == 5000
