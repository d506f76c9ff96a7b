"""Quality rules, personal data, languages, language-model scores, token packing and piece coding."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerframe.llm import language, packing, pieces, pii, quality, scoring
from ledgerframe.llm.tokens import tokenizer_path


def prose(rng, n, words=("the", "river", "runs", "past", "old", "stone", "mills", "and", "barges", "wait", "below")):
    return " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."


# Packing

def test_packing_is_an_exact_round_trip(table, odd_rows):
    rng = random.Random(2)
    rows = odd_rows + [(100 + i, prose(rng, rng.choice([3, 90, 700, 5_000]))) for i in range(60)]
    got = packing.pack_documents(table(rows, "start").repartition(3)).collect()
    reader = Tokenizer.from_file(tokenizer_path(packing.WORD_VOCABULARY))
    want = Counter((i, tuple(reader.encode(t or "", add_special_tokens=False).ids + [2])) for i, t in rows)
    single = {i for i, n in Counter(i for i, _ in rows).items() if n == 1}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for (i, ids) in want:
        if i in single:
            parts = sorted(by_doc[i], key=lambda r: r["start"])
            assert [r["start"] for r in parts] == [sum(p["length"] for p in parts[:k]) for k in range(len(parts))]
            assert tuple(np.frombuffer(b"".join(r["ids"] for r in parts), "<u4").tolist()) == ids
    assert sum(r["length"] for r in got) == sum(len(ids) * n for (_, ids), n in want.items())
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r["offset"])
        size = sum(r["length"] for r in parts)
        assert parts[0]["offset"] == 0 and all(a["offset"] + a["length"] == b["offset"] for a, b in zip(parts, parts[1:]))
        assert size == parts[0]["sequence_length"] <= 4096 and size & (size - 1) == 0


@pytest.mark.parametrize("partitions", [1, 5])
def test_steps_hold_equal_tokens_across_tasks(table, odd_rows, partitions):
    rng = random.Random(4)
    rows = odd_rows + [(100 + i, prose(rng, rng.choice([3, 20, 90]))) for i in range(80)]
    packed = packing.pack_documents(table(rows).repartition(partitions), tiers=(16, 32, 64))
    got = packing.group_steps(packed, step_tokens=128).collect()
    tokens, lengths, steps = Counter(), defaultdict(set), defaultdict(set)
    for r in got:
        tokens[r["step_group"]] += r["length"]
        lengths[r["step_group"]].add(r["sequence_length"])
        steps[r["sequence_id"]].add(r["step_group"])
    assert sorted(tokens) == list(range(len(tokens))) and len(tokens) > 10
    assert all(tokens[step] == 128 for step in range(len(tokens) - 1)) and 0 < tokens[len(tokens) - 1] <= 128
    assert all(len(own) == 1 for own in steps.values())
    assert sum(len(own) > 1 for own in lengths.values()) < len({r["sequence_length"] for r in got})


def test_digests_are_those_of_plain_packing(spark, tmp_path):
    # The registered job on a small table: every token once, checksums of the tokenizer's own ids.
    rows = [(3, "The old mill."), (5, None), (9, ""), (12, "barges wait below the mill " * 900)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    reader = Tokenizer.from_file(tokenizer_path(packing.WORD_VOCABULARY))
    ids = {i: np.array(reader.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in rows}
    pieces = packing.packed_sequences(spark, str(tmp_path)).collect()
    for r in pieces:
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(own[r["start"]:r["start"] + r["length"]].tobytes())
    assert sum(r["length"] for r in pieces) == sum(map(len, ids.values()))


# Quality rules

def test_rule_counts():
    assert quality.repeated_words(b"a b c d e x a b c d e".split()) == 10
    assert quality.repeated_words(b"a a a a a a".split()) == 6
    assert quality.repeated_words(b"a b c d".split()) == 0
    assert quality.duplicate_lines(b"a\n\n\n a\na\na".split(b"\n")) == 2


def test_viterbi_finds_the_best_labelling():
    model = quality.LineModel(np.random.default_rng(1).normal(size=10) * 3, 0.7)
    lines = [b"Plain words here.", b"### $$$ ###", b"MORE LOUD TEXT!!", b"", b"1 2 3", b"Plain words here."]
    scores = quality.line_features(lines) @ model.weights
    value = lambda labels: (sum(s for s, y in zip(scores, labels) if y)
                            + model.stay * sum(a == b for a, b in zip(labels, labels[1:])))
    best = max(([bool(k >> i & 1) for i in range(6)] for k in range(64)), key=value)
    assert model.content(lines).tolist() == best


def test_line_model_separates_held_out_documents(spark, table, odd_rows):
    rng = random.Random(6)
    good = lambda: "\n".join(prose(rng, 12) for _ in range(3))
    bad = lambda: "\n".join(" ".join(f"{w}$$" for w in prose(rng, 12).upper().split()) for _ in range(3))
    rows = [(i, good() if i % 2 else bad()) for i in range(120)]
    docs = table(rows, "rules")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(5_000, None)], "doc_id long, quality int")
    model = quality.train_line_model(docs, labels)
    kept = quality.keep_good_documents(table(rows[60:] + [(900 + i, t) for i, t in odd_rows], "rules"), model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect() if r["doc_id"] < 900} == {i for i in range(60, 120) if i % 2}


def test_menu_above_prose_is_labelled_apart(spark, table):
    rng = random.Random(7)
    menu = lambda: [f"{w.upper()} | {rng.randrange(99)} $$" for w in prose(rng, 6).split()]
    lines = lambda n: [prose(rng, 14) for _ in range(n)]
    docs = table([(i, "\n".join(lines(3) if i % 2 else menu())) for i in range(80)])
    model = quality.train_line_model(docs, spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int"))
    page = [x.encode() for x in menu() + lines(4)]
    assert model.content(page).tolist() == [False] * 6 + [True] * 4
    rules = table([(1, b"\n".join(page).decode())]).select(quality.quality_rules(F.col("text"), model).alias("r")).first().r
    assert 0.5 < rules.content_share < 1 and rules.kept


def brute_counts(text):
    """Word characters, symbols, repeated lines, words in repeated windows, and the base verdict."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_rule_counts_match_brute_force(table, odd_rows):
    rng = random.Random(12)
    rows = [r for r in odd_rows if len(r[1] or "") < 1_000]
    rows += [(100 + i, "".join(rng.choice(["a ", "b ", "é# ", "c\t", "\n", "$", "\r", "d\x0b "]) for _ in range(rng.randrange(90))))
             for i in range(80)]
    got = table(rows).select("doc_id", "text", quality.quality_rules(F.col("text"), quality.NO_LABELS).alias("r")).collect()
    for r in got:
        assert tuple(r.r)[:6] == brute_counts(r.text), r.text
    assert quality.keep_good_documents(table([]), quality.NO_LABELS).count() == 0


def test_line_model_without_labels(spark, table):
    model = quality.train_line_model(table([(1, "a")]), spark.createDataFrame([], "doc_id long, quality int"))
    assert model.content([b"x", b""]).all()


# Personal data; all addresses and numbers are made up for the tests.

def test_exact_spans():
    text = "to a.b@x-y.org, 10.0.0.256 or 010.0.0.1; 4111 1111 1111 1111 and 4111 1111 1111 1112, +49 (30) 555-0100."
    assert [(pii.KINDS[k], text[a:b]) for k, a, b in pii.exact_spans(text)] == [
        ("email", "a.b@x-y.org"), ("ip", "010.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 555-0100")]
    assert pii.exact_spans("9" * 10_000 + "x" * 100_000 + "@") == []


def test_labelers_agree_on_loose_forms(table, odd_rows):
    rng = random.Random(5)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = [(i, f"{prose(rng, 9)} phone +1 ({digits(3)}) 555-{digits(4)} or mail jo{i}@example.com; "
                f"order {digits(9)} ref {digits(8)}") for i in range(80)]
    found = pii.train_classifier(table(rows + odd_rows, "spans"))
    clean = lambda text: pii.redacted(text, pii.personal_spans(text, found)[1])
    assert clean("phone (376) 555-9077, mail jo(at)example(dot)com") == "phone <PHONE>, mail <EMAIL>"
    assert clean("mail jane(at)example.com") == "mail <EMAIL>"
    assert clean("order 482910573") == "order 482910573"
    docs = table([(1, None), (2, "é jo@example.com"), (3, "")], "clean")
    redacted = pii.redact_personal_data(docs, found)
    assert redacted.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in redacted.collect()} == {1: None, 2: "é <EMAIL>", 3: ""}
    spans = {r["doc_id"]: (r["exact"], r["spans"]) for r in pii.find_personal_data(docs, found).collect()}
    assert spans == {1: ("", ""), 2: ("email:2:16", "email:2:16"), 3: ("", "")}


def test_reliabilities_recover_planted_labelers():
    rng = np.random.default_rng(7)
    truth = rng.random(20_000) < 0.3
    votes = sum(np.where(rng.random(len(truth)) < right, truth + 1, 2 - truth) * 3 ** i
                for i, right in enumerate((0.95, 0.9, 0.8, 0.55)))
    seen, place, counts = np.unique(votes, return_inverse=True, return_counts=True)
    belief = pii.reliabilities(seen, counts)[place]
    assert ((belief > 0.5) == truth).mean() > 0.94


# Languages; the sentences are made up for the tests.

def test_languages_of_held_out_texts(spark, odd_rows):
    rng = random.Random(9)
    words = {"en": "the and with which house water going".split(), "de": "der und mit welche haus wasser gehen".split(),
             "fr": "le et avec quelle maison eau aller".split(), "es": "el y con cual casa agua ir ciudad".split()}
    rows = [(i, prose(rng, 30, words[lang]), lang) for i, lang in enumerate(list(words) * 20)]
    model = language.train_language_model(
        spark.createDataFrame(rows[:40] + [(98, None, "en"), (99, "x", None)], "doc_id long, text string, lang string"))
    test = spark.createDataFrame([(i, t, g) for i, t, g in rows[40:]] + [(0, t, "und") for t in (None, "", "12 !")],
                                 "doc_id long, text string, p string")
    got = test.select("p", language.language_of(F.col("text"), model).alias("q")).collect()
    assert all(r["p"] == r["q"]["lang"] and 0 <= r["q"]["score"] <= 1 for r in got)


def test_languages_without_labels(spark):
    model = language.train_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert model.predict(b"some text") == ("und", 0.0)


# Language-model scores

def test_scores(table, odd_rows, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 5)  # so that most words and pairs take the shuffled way
    monkeypatch.setattr(scoring, "FREQUENT_PAIRS", 5)
    rng = random.Random(11)
    rows = [(i, prose(rng, 40)) for i in range(100, 160)] + odd_rows + [(300, "never seen words")]
    got = scoring.score_documents(table(rows, "score"), F.col("doc_id") < 150).collect()
    words = lambda t: (t or "").encode().lower().split() + [b"\n"]
    counts = Counter(w for i, t in rows if i < 150 for w in words(t))
    n, v = sum(counts.values()), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words(t))
    want = sorted((i, len(words(t)), sum(w in counts for w in words(t)), n, round(base(t), 3)) for i, t in rows)
    assert want == sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 3))
                          for r in got)
    assert all(r["score"] < 0 for r in got)
    held_out = [r for r in got if 150 <= r["doc_id"] < 160]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_the_whole_previous_word_counts(table):
    """'of' and 'if' end alike, yet other words follow them."""
    rows = [(i, "of course" if i % 2 else "if only") for i in range(40)]
    rows += [(100, "of course"), (101, "of only"), (102, "if only"), (103, "if course")]
    got = {r["doc_id"]: r["score"] for r in scoring.score_documents(table(rows), F.col("doc_id") < 100).collect()}
    assert got[100] > got[101] + 0.5 and got[102] > got[103] + 0.5


def test_predictions_sum_to_one(table):
    rng = random.Random(12)
    rows = table([(i, prose(rng, 50)) for i in range(40)]).withColumn("trained", F.lit(True))
    pairs, words, sizes, frequent = scoring.fit(scoring.count_pairs(rows).cache())
    seen = words.where("total > 0").select("key")
    every = (seen.withColumnRenamed("key", "previous").crossJoin(seen.withColumnRenamed("key", "word"))
             .join(pairs, ["previous", "word"], "left").fillna(0))
    totals = scoring.predictions(every, words, sizes, frequent).groupBy("previous").agg(F.sum("p").alias("p"))
    left = {r["key"]: (1 + sizes.discount * r["tables"]) / (1 + r["total"]) * sizes.new_word for r in words.collect()}
    assert totals.count() > 10
    for r in totals.collect():
        assert r["p"] + left[r["previous"]] == pytest.approx(1, abs=1e-9)


# Pieces

@pytest.fixture(scope="module")
def vocabulary():
    return Path(tokenizer_path(pieces.PIECE_VOCABULARY)).read_bytes()


def test_piece_coding_round_trip(table, odd_rows):
    texts = [*odd_rows, (30, "  two  spaces ▁ and\ttab "), (31, "▁"), (32, "x" * 5_000), (33, "\U0001f600 क्षि")]
    got = pieces.encode_documents(table(texts, "ids")).collect()
    assert sorted((r["doc_id"], r["decoded"]) for r in got) == sorted((i, t or "") for i, t in texts)


def test_streaming_search_equals_the_whole_one(vocabulary):
    coder, rng = pieces.PieceCoder(vocabulary), random.Random(13)
    for _ in range(30):
        text = "".join(rng.choice("abeilnorst") for _ in range(rng.randrange(1, 300)))
        best = [0.0] + [-math.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - coder.longest), end):
                if text[start:end] in coder.pieces:
                    best[end] = max(best[end], best[start] + coder.pieces[text[start:end]][0])
        score = {i: s for s, i in coder.pieces.values()}
        assert sum(score[i] for i in coder.search(text)) == pytest.approx(best[-1])


def test_search_agrees_with_the_public_library(vocabulary):
    """The library searches the same way once the vocabulary is marked as scored pieces (type 1)."""
    at = vocabulary.rfind(b"\x18\x02")
    library = SentencePieceProcessor(model_proto=vocabulary[:at] + b"\x18\x01" + vocabulary[at + 2:])
    text = "Barges wait below the old stone mills and the river runs past"
    score = {i: s for s, i in pieces.PieceCoder(vocabulary).pieces.values()}
    ours = pieces.PieceCoder(vocabulary).encode(text).tolist()
    assert sum(score[i] for i in ours) >= sum(score[i] for i in library.encode(text))
    assert library.decode(ours) == text


@pytest.mark.parametrize("job", [lambda d: packing.group_steps(packing.pack_documents(d)), pieces.encode_documents,
                                 lambda d: scoring.score_documents(d, F.lit(True)),
                                 lambda d: pii.find_personal_data(d, pii.train_classifier(d))])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0
