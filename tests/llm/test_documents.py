"""Text operators against plain versions, over small rows that include odd ones."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import new_lines
from tierlake.llm import class_language_model
from tierlake.llm.class_language_model import score_text
from tierlake.llm.decontamination import find_benchmark_passages
from tierlake.llm.line_dedup import remove_repeated_lines
from tierlake.llm.near_dedup import near_duplicates
from tierlake.llm.packing import pack_documents, word_tokenizer
from tierlake.llm.personal_data import find_personal_data, find_spans
from tierlake.llm.phrase_fingerprint import fingerprint_documents
from tierlake.llm.quality import score_quality, train_quality_model

DOCS = "doc_id long, text string, doc string, bucket int"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def invented(seed: int, words: int) -> str:
    """Made-up prose with a line break now and then."""
    pick = random.Random(seed)
    return "".join(pick.choice("abcdefgh") * pick.randint(1, 3) + pick.choice("xyzuv") + pick.choice("     \n") for _ in range(words)).strip()


@pytest.fixture(scope="module")
def texts():
    base = [invented(n, 120) for n in range(6)]
    near = base[0].replace(base[0].split()[50], "other", 1)
    return dict(enumerate([*base, base[1], base[1], near, None, "", " \n ", "one", "one", "word " * 30_000, "é漢 字\n" * 3]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(n, t, "x", n) for n, t in texts.items()], DOCS)


OPERATORS = {
    "near": near_duplicates,
    "lines": remove_repeated_lines,
    "pack": lambda d: pack_documents(d, VOCABULARY),
    "personal": find_personal_data,
    "fingerprint": fingerprint_documents,
    "language": lambda d: score_text(d.selectExpr("*", "doc_id % 5 = 1 AS held_out"), "held_out"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], DOCS)).count() == 0


def linked_by_all_pairs(texts):
    """Expected ``(n_shingles, component_id, kept)`` of each text, from comparing every pair."""
    sets = {}
    for n, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[n] = {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    group = {n: n for n in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {n: (len(sets[n]), g, g == n) for n, g in group.items()}


def test_near_duplicates_match_all_pairs(docs, texts):
    out = near_duplicates(docs, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == linked_by_all_pairs(texts)


def test_links_within_a_template_family_are_found(spark):
    """Made-up letters of one template: too far from its first text, but near each other in small groups."""
    template = [f"w{n}" for n in range(200)]
    texts = {0: " ".join(template)}
    for n in range(1, 41):
        words, group = list(template), n % 8
        for k in range(9):
            words[4 + 20 * k + group] = f"group{group}-{k}"
        for at in random.Random(n).sample(range(15, 200, 20), 5):
            words[at] = f"own{n}-{at}"
        texts[n] = " ".join(words)
    expected = linked_by_all_pairs(texts)
    assert 1 < sum(kept for _, _, kept in expected.values()) < len(texts)
    out = near_duplicates(spark.createDataFrame([(n, t, "x", n) for n, t in texts.items()], DOCS), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == expected


def test_later_copies_of_passages_go(spark):
    a, b = "one two three\nfour five six", "seven eight nine ten"
    rows = {1: f"{a}\n{b}", 2: f"new\n{a}\n\n{b}\nend", 3: b, 4: "p q\n" * 7 + "p q", 5: None, 6: "", 7: f"{b}\n{a}"}
    out = remove_repeated_lines(spark.createDataFrame([(n, t, "x", n) for n, t in rows.items()], DOCS), min_words=6)
    # 3 is too short to count as a passage; 4 repeats its own first three lines.
    expected = rows | {2: "new\n\nend", 4: "p q\np q\np q", 7: b}
    assert {r.doc_id: r.text for r in out.collect()} == expected
    assert out.columns == ["doc_id", "text", "doc", "bucket", "removed_lines"]


def test_repeated_documents_with_blank_lines_are_dropped(spark):
    text = "\n\n".join(invented(n, 20) for n in range(3))
    docs = spark.createDataFrame([(1, text), (2, text), (3, " \n\n")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in new_lines(spark, docs, "").collect()} == {1: text, 3: " \n\n"}


def test_passages_are_measured_in_words(spark):
    tabs, code = "a\tb\tc\td\n\t\ne\tf\tg\th", "        if x:\n            y()"
    docs = spark.createDataFrame([(1, tabs), (2, tabs), (3, code), (4, code)], "doc_id long, text string")
    out = {r.doc_id: r.text for r in remove_repeated_lines(docs, min_words=8).collect()}
    assert out == {1: tabs, 2: "\t", 3: code, 4: code}


def test_tokens_are_those_of_the_vocabulary():
    pick = random.Random(1)
    texts = ["", " ", " a  b ", "a <|endoftext|> b", "\0 a"]
    texts += ["".join(pick.choice([" ", " ", "a", "b", "\n", "'s", "é", "1", ".", "\x1d", "\xa0"]) for _ in range(30)) for _ in range(3000)]
    expected = [x.ids for x in Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(word_tokenizer(VOCABULARY).encode(t), "<u4").tolist() for t in texts] == expected


def test_packing_is_a_round_trip(docs, texts):
    rows = pack_documents(docs, VOCABULARY, capacity=64).toPandas()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for n, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.tokens), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[n] or "", add_special_tokens=False).ids, 2]
        assert (own.length.iloc[1:] == 64).all()
    rows = rows.sort_values(["sequence_id", "offset"])
    placed = rows.groupby("sequence_id").length
    assert (rows.offset == placed.cumsum() - rows.length).all()
    assert placed.sum().max() <= 64
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 64) + 2


def test_benchmark_passages_are_found_despite_edits(spark):
    items = [(n, invented(100 + n, 40)) for n in range(5)] + [(9, "not there"), (10, None)]
    held = list(items[1][1])
    for at in range(5, len(held), 20):
        held[at] = "Q"
    rows = [(0, invented(50, 300)), (1, "".join(held)), (2, f"{invented(51, 50)} {items[2][1].upper()} end"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in out} == {(1, 1), (2, 2)}
    assert {r.edits for r in out if r.doc_id == 2} == {0}
    assert find_benchmark_passages(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = ["天地玄黄宇宙洪荒", "да нет", "Yes or no", "ox", "", " ", None, "one two three", "x"]
    texts = ["他说天地玄黄宇宙洪荒。", "«Да нет», скажет", "да нет", "(yes\nOR no)", "yes or nothing", "fox ox2", "an ox", None, "", "ones two three", "one two  three", "one two three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = find_benchmark_passages(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    expected = set()
    for d, text in enumerate(texts):
        for n, item in enumerate(items):
            if not text or not (item or "").strip():
                continue
            # Only A-Z are lower-cased; Chinese words have no borders.
            plain = [re.sub("[A-Z]", lambda c: c[0].lower(), re.sub(r"\s", " ", t)) for t in (text, item)]
            pattern = re.escape(plain[1]) if item[0] == "天" else rf"(?<!\w){re.escape(plain[1])}(?!\w)"
            if found := re.search(pattern, plain[0]):
                expected.add((d, n, *found.span(), 0))
    assert {tuple(r) for r in out} == expected and {(0, 0), (2, 1), (3, 2), (6, 3), (11, 7)} == {(d, n) for d, n, *_ in expected}
    assert find_benchmark_passages(docs.limit(0), spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0


def test_personal_data_spans():
    # Made up: none of these belongs to anyone.
    text = "mail a.b@x.example, 10.0.0.1 or 300.1.1.1, card 4539 1488 0343 6467, +1 (555) 555-0100, GB82 WEST 1234 5698 7654 32"
    found = {kind: text[a:b] for kind, a, b, _ in find_spans(text)}
    assert found == {
        "email": "a.b@x.example", "ip": "10.0.0.1", "card": "4539 1488 0343 6467", "phone": "+1 (555) 555-0100",
        "iban": "GB82 WEST 1234 5698 7654 32",
    }
    assert find_spans("9" * 200_000) == find_spans("a" * 200_000 + "@") == []


def test_account_numbers_end_where_their_check_passes():
    # Made up for this test.
    text = "pay BE68 5390 0754 7034 EUR 20 or GB82 WEST 1234 5698 7654 32 BE68 5390 0754 7034, not BE69 5390 0754 7034 NOW"
    found = [text[a:b] for kind, a, b, _ in find_spans(text) if kind == "iban"]
    assert found == ["BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32", "BE68 5390 0754 7034"]


@pytest.mark.parametrize("text", ["Password: correct-horse", "PASSWORD=correct-horse", "Api_Key = correct-horse"])
def test_secrets_are_found_in_any_letter_case(text):
    assert [(kind, a, b) for kind, a, b, _ in find_spans(text)] == [("secret", 0, len(text))]


def test_secrets_need_no_digit():
    # Made up for this test.
    text = "password: correct-horse-battery"
    assert [(kind, a, b) for kind, a, b, _ in find_spans(text)] == [("secret", 0, len(text))]


def test_long_secrets_are_found_whole():
    text = "token=" + "aB3." * 300  # made up for this test
    assert [(kind, a, b) for kind, a, b, _ in find_spans(text)] == [("secret", 0, len(text))]


def test_fingerprints_compare_neighbours(docs, texts):
    out = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert set(out) == set(texts)
    assert out[7].near_next == 1 and out[7].fingerprint == out[6].fingerprint == out[1].fingerprint
    assert out[5].near_edited > 0.4 > out[5].near_next
    assert out[10].near_next == 1 and out[10].n_chars == 0


def test_quality_tells_junk_from_prose(spark):
    good = [(n, invented(n, 80), 1) for n in range(60)]
    bad = [(100 + n, invented(n, 80).upper().replace(" ", "!! "), 0) for n in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = train_quality_model(rows.select("doc_id", "text"), rows.where("doc_id % 2 = 0").select("doc_id", "quality"))
    out = {r.doc_id: r.score for r in score_quality(rows, model).collect()}
    assert min(out[n] for n in range(60)) > 0.5 > max(out[100 + n] for n in range(60))
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())


def test_language_model_counts_and_gains(spark):
    pick = random.Random(5)
    # Two made-up languages that never mix: what came before tells what follows.
    rows = [(n, " ".join(f"{'ab'[n % 2]}{pick.randint(1, 30)}" for _ in range(100))) for n in range(100)] + [(100, None), (101, "new words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id >= 80 AS held_out")
    out = {r.doc_id: r for r in score_text(docs, "held_out", classes=4).collect()}
    assert len(out) == 102 and out[0].train_tokens == 80 * 101
    assert (out[100].n_tokens, out[100].n_known, out[101].n_tokens, out[101].n_known) == (1, 1, 3, 1)
    assert all(out[n].score > out[n].base_score for n in range(80, 100))


def test_word_classes_rest_on_the_whole_text(spark, monkeypatch):
    monkeypatch.setattr(class_language_model, "CORE_WORDS", 6)
    pick = random.Random(6)
    rows = [(n, " ".join(str(int(pick.paretovariate(0.7)) % 40) for _ in range(30)), n % 5 == 0) for n in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    one, many = ({r.doc_id: r.score for r in score_text(docs.repartition(n), "held_out", classes=4).collect()} for n in (1, 7))
    assert one == pytest.approx(many)


def test_base_scores_match_word_counts(spark):
    rows = [(1, "a A b\x1dc"), (2, "b\tb É"), (3, None), (4, "new a"), (5, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id >= 4 AS held_out")
    tokens = {n: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("A", "a")), None] for n, t in rows}
    counts = Counter(t for n in (1, 2, 3) for t in tokens[n])
    total = counts.total() + 0.5 * (len(counts) + 1)
    out = {r.doc_id: r for r in score_text(docs, "held_out", classes=2).collect()}
    for n, own in tokens.items():
        assert out[n].base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / total) for t in own))
        assert (out[n].n_tokens, out[n].n_known, out[n].train_tokens) == (len(own), sum(t in counts for t in own), counts.total())
