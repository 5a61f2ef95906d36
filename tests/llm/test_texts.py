"""Packing, decontamination and the trained operators over small tables."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from odd_documents import rows, table, words

from gradelens.llm import decontamination, language, packing, personal_data, quality, toxicity
from gradelens.llm.common import held_out


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_is_a_gapless_round_trip(spark, tokenizer):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer).encode
    want = sorted((i or -1, k // 64, k, ids[k : k + 64]) for i, t in rows()
                  for ids in [[*encode(t or "", add_special_tokens=False).ids, 0]] for k in range(0, len(ids), 64))
    pieces = packing.tokenized_pieces(table(spark), tokenizer, 64, with_ids=True).cache()
    found = packing.pack(pieces, 64).collect()
    assert sorted((r.doc_id or -1, r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == want
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in found)
    ends: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def fewest(sizes: tuple[int, ...], room: int) -> int:
    """The smallest number of sequences, by trying every subset of the pieces."""
    best = [(0, 0)]  # sequences before the last, and tokens in the last
    for chosen in range(1, 1 << len(sizes)):
        options = []
        for i, n in enumerate(sizes):
            if chosen >> i & 1:
                full, used = best[chosen ^ 1 << i]
                options.append((full, used + n) if used + n <= room else (full + 1, n))
        best.append(min(options))
    return best[-1][0] + bool(best[-1][1])


def test_plans_use_every_piece_and_nearly_the_fewest_sequences():
    rng = random.Random(2)
    for _ in range(200):
        sizes = tuple(rng.randint(1, 30) for _ in range(rng.randint(0, 9)))
        plan = packing.plan_sequences({n: sizes.count(n) for n in sizes}, 30)
        assert all(sum(lengths) <= 30 for lengths, _ in plan)
        assert sorted(n for lengths, times in plan for n in lengths * times) == sorted(sizes)
        assert 9 * sum(times for _, times in plan) <= 11 * fewest(sizes, 30) + 6


def test_edit_distance_equals_the_textbook_recursion():
    rng = random.Random(6)
    for _ in range(200):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 9))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a):
            last, row[0] = row[0], i + 1
            for j, y in enumerate(b):
                last, row[j + 1] = row[j + 1], min(last + (x != y), row[j] + 1, row[j + 1] + 1)
        assert decontamination.edit_distance_within(a, b) == min(row)


def test_shared_substrings_never_hide_a_close_text():
    rng, close = random.Random(7), 0
    for k in range(300):
        item = words(k, 12)
        text = f"{words(k + 900, 5)} {decontamination._edited(item, rng.random() * 0.2, rng)} {words(k + 950, 5)}"
        found, most = decontamination.edit_distance_within(item, text), int(len(item) * 0.1)
        assert decontamination.distance_up_to(item, text, most) == (found if found <= most else None)
        close += found <= most
    assert 50 < close < 250


def test_edited_benchmark_items_are_found_and_clean_text_is_not(spark):
    rng = random.Random(9)
    items = [(k, words(100 + k, 40)) for k in range(40)] + [(90, None), (91, ""), (92, "the")]
    docs = [(k, words(200 + k, 90) + " " + decontamination._edited(t, 0.04 * (k % 2), rng).upper() + "\n" + words(300 + k, 9))
            for k, t in items[:40]] + [(1000 + k, words(500 + k, 150)) for k in range(60)] + [(None, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(table(spark, docs), benchmark).collect()}
    assert found <= {(k, k) for k in range(40)}
    assert {(k, k) for k in range(0, 40, 2)} <= found
    assert len(found) >= 38
    assert decontamination.leaked_items(table(spark, docs), benchmark.limit(0)).count() == 0
    assert decontamination.leaked_items(table(spark, []), benchmark).count() == 0


def test_benchmark_items_with_a_tenth_of_edits_are_found(spark):
    rng = random.Random(4)
    items = [(k, words(100 + k, 18)) for k in range(100)]
    docs = [(k, f"{words(300 + k, 60)} {decontamination._edited(t, 0.09, rng)} {words(500 + k, 60)}") for k, t in items]
    found = decontamination.leaked_items(table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} <= {(k, k) for k in range(100)}
    assert len(found) >= 95


def test_short_and_undivided_benchmark_items_are_found_unchanged(spark):
    rng = random.Random(8)
    signs = lambda n: "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(n))
    items = [(k, signs(40 + k) if k % 2 else words(k, 40)[: 41 + k // 2].strip().ljust(41, "e")) for k in range(30)]
    docs = [(k, f"{signs(30)}{t}{signs(30)}" if k % 2 else f"{words(60 + k, 30)} {t} {words(90 + k, 30)}") for k, t in items]
    found = decontamination.leaked_items(table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(k, k, 0) for k in range(30)}


def test_cross_parsing_counts_longest_matches():
    model = language.train({"x": ["abcabd"], "y": ["zzzz"]})
    weights = np.log2([6, 4])
    assert np.allclose(model.costs(["abdabcab", "zzzzz"]) / weights, [[1, 8], [5, 1]])


def test_one_long_document_does_not_make_up_a_language():
    # Made-up texts; the first is one line over and over.
    model = language.train({"x": ["zq zq " * 20_000, *(words(k, 400) for k in range(9))], "y": ["vwxyz " * 900]})
    junk = language.train({"x": ["zq zq " * 20_000], "y": ["vwxyz " * 900]})
    assert model.costs([words(50, 200)])[0, 0] < 0.7 * junk.costs([words(50, 200)])[0, 0]


def test_languages_are_told_apart_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(language.labelled_sample(docs, ~held_out("doc_id")))
    found = language.identify(docs.where(held_out("doc_id")), model).join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = {(r.doc_id, r.lang_pred) for r in language.identify(table(spark), model).collect()}
    assert {(1, "und"), (2, "und"), (3, "und")} <= odd
    assert (4, "und") not in odd
    assert language.identify(table(spark), language.train({})).where("lang_pred <> 'und' or score <> 0").count() == 0
    left = language.with_language(table(spark), model)
    assert left.columns == table(spark).columns
    assert left.count() == len([t for _, t in rows() if any(map(str.isalpha, t or ""))])


def test_toxic_and_poor_documents_are_recognised_when_held_out(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    learn, rest = docs.where(~held_out("doc_id")), docs.where(held_out("doc_id")).join(labels, "doc_id")
    toxic = [(r.score, r.toxic) for r in toxicity.score(rest, toxicity.train(learn, labels)).join(labels, "doc_id").collect()]
    pairs = [(a > b) + (a == b) / 2 for a, x in toxic if x == 1 for b, y in toxic if y == 0]
    assert sum(pairs) / len(pairs) >= 0.85
    good = quality.score(rest, quality.train(learn, labels)).join(labels, "doc_id").where("quality is not null").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in good]) >= 0.9


def test_classifiers_survive_odd_and_missing_rows(spark):
    docs, labels = table(spark), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.score(docs, toxicity.train(docs, labels)).where("score < 0.5").count() == len(rows())
    assert quality.score(docs, quality.train(docs, labels)).where("score = 0.5").count() == len(rows())


def test_personal_data_in_plain_and_rewritten_form(spark):
    # Made-up addresses and numbers.
    plain = ["mail a.b@c-d.example.org.", "x@y @z.com p@q.r_s@t.u", "host 10.0.0.12, not 10.0.0.999 or 1.2.3.4.5.6.7.8",
             "card 4111 1111 1111 1111 or 4111111111111112", "call +1 (555) 010-7788 or +12 3", None, "", "1" * 3000 + "@" * 50]
    many = [f"{words(k, 9)} {plain[k % 5]} {words(k + 50, 9)}" for k in range(60)]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    number = lambda t: re.sub("[^0-9]", "", t)
    valid = {"email": lambda t: True, "ip": lambda t: all(len(p) < 4 and int(p) < 256 for p in t.split(".")),
             "card": lambda t: 16 <= len(number(t)) <= 19 and personal_data.luhn(number(t)),
             "phone": lambda t: 8 <= len(number(t)) <= 15}
    docs = table(spark, list(enumerate(plain + many)))
    found = personal_data.find(docs, personal_data.train(docs)).collect()
    assert len(found) == len(plain + many)
    for r in found:
        text = (plain + many)[r.doc_id] or ""
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid[k](m[0])]
        assert [tuple(s) for s in r.plain] == want
        assert not any(a.start < b.end and b.start < a.end for a in r.added for b in r.plain)


def test_rewritten_addresses_are_found_in_prose_without_digits(spark):
    # Made-up addresses.
    plain = [(k, f"{words(k, 30)} {a}.{b}@{c}.org {words(k + 99, 30)}") for k in range(200)
             for a, b, c in [words(k + 300, 3).split()]]
    hidden = ["mary.jones [at] mail [dot] com", "peter.smith(at)mail.com"]
    docs = [(k, f"{words(k + 600, 40)} {hidden[k % 2]} {words(k + 700, 40)}") for k in range(40)]
    found = personal_data.find(table(spark, docs), personal_data.train(table(spark, plain))).collect()
    right = [any(docs[r.doc_id][1][s.start : s.end] == hidden[r.doc_id % 2] for s in r.added) for r in found]
    assert sum(right) >= 36


def test_words_that_differ_in_case_or_signs_are_encoded_once(tokenizer):
    from tokenizers import Tokenizer

    definition = open(tokenizer, encoding="utf-8").read()
    words, library = packing.WordTokenizer(definition), Tokenizer.from_str(definition)
    # Made-up texts with contractions, special strings, combining marks and letters whose case is unusual.
    texts = ["Don't STOP. it's, I'LL!! x_y a&&& Éa,. İstanbul. ΣΑΣ, ŉa. ǅ. ẞ.", "a<|endoftext|>b <|ENDOFTEXT|> e.́ é. ×÷. '. A'S. 12a. _",
             "", " ", "\n\n", "a\tb  c d.", "(a) ŁÓDŹ! 漢字. слово, СЛОВО."]
    for text, ids in zip(texts, words(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
    words(["quibble $$$"])
    words._ids, words.tokenize = lambda new: iter(()), None  # fails if anything is left to encode
    assert words(["Quibble$$$"]) == words(["QUIBBLE$$$"]) == words(["quibble $$$"])
