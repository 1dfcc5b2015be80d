"""Toxicity, language, personal data: invented texts, with the odd rows that real tables have."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tickerlake.llm import language_id, personal_data, toxicity

ODD = [(90, None), (91, ""), (92, " \n\t "), (93, "123 !? 456")]


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up sentences: the word "grobl" makes a text toxic.
    rows = [(i, f"some quiet words number{i % 7} about the weather " * 3 + ("you grobl" if i % 3 == 0 else "you all")) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(250, None)], "doc_id long, toxic int")
    return docs, labels


def test_toxicity_of_rows_that_were_not_learned(spark, labelled):
    docs, labels = labelled
    weights = toxicity.fit(docs, labels)
    assert len(weights) < 200
    scores = {r.doc_id: r.score for r in toxicity.score(docs, weights, keep=("doc_id",)).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(200, 300))


def test_toxicity_of_odd_rows_and_without_labels(spark, labelled):
    docs, labels = labelled
    odd = spark.createDataFrame([(i, t, 7.0) for i, t in ODD], "doc_id long, text string, score double")
    rows = toxicity.score(odd, toxicity.fit(docs, labels), keep=("doc_id", "score")).collect()
    assert len({r.score for r in rows[:3]}) == 1 and 0 <= rows[0].score < 0.5
    assert {r.score for r in toxicity.score(odd, toxicity.fit(docs, labels.limit(0))).collect()} == {0.5}
    assert toxicity.score(odd.limit(0), []).count() == 0


def test_toxicity_is_learned_in_little_more_memory_than_the_model_takes():
    # Made-up words, nearly all of them different, so that most features have a weight to learn.
    texts = [" ".join(f"w{i * 700 + k}" for k in range(700)) for i in range(2000)]
    batches = [pa.record_batch([pa.array(texts[at : at + 100]), pa.array([0.0, 1.0] * 50)], names=["text", "label"]) for at in range(0, 2000, 100)]
    tracemalloc.start()
    learned = sum(batch.num_rows for batch in toxicity.learn(iter(batches), l1=0.0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert learned > 1_000_000
    assert peak < 1.5 * 2 * 8 * (1 << toxicity.BITS)


def test_language_of_rows_that_were_not_learned(spark):
    words = {"aa": "kala mena tuli", "bb": "strun glock wirft", "cc": "ço são não"}
    rows = [(i, f"{words[c]} {words[c][i % 5:]} " * (1 + i % 4), c) for i, c in enumerate(list(words) * 40)]
    docs = spark.createDataFrame([*rows, (500, "kala", None), *((i, t, "aa") for i, t in ODD)], "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 90"))
    found = {r.doc_id: r for r in language_id.identify(docs, model, keep=("doc_id", "lang")).collect() if r.doc_id not in range(90, 94)}
    assert all(r.lang_pred == r.lang and not r.ambiguous for r in found.values() if r.lang)
    odd = language_id.identify(docs.where("lang = 'aa' and doc_id between 90 and 93").where("length(trim(text)) < 12 or text is null"), model).collect()
    assert {r.lang_pred for r in odd if r.score == 0} == {"und"}
    assert {r.lang_pred for r in language_id.identify(docs, language_id.fit(docs.limit(0))).collect()} == {"und"}


def test_repeated_rows_do_not_change_what_is_learned(spark, labelled):
    docs, labels = labelled
    assert sorted(toxicity.fit(docs.union(docs), labels, 50)) == sorted(toxicity.fit(docs, labels, 50))
    spoken = docs.selectExpr("doc_id", "text", "if(doc_id % 3 = 0, 'aa', 'bb') as lang")
    once, twice = language_id.fit(spoken, 60), language_id.fit(spoken.union(spoken), 60)
    assert once.languages == twice.languages and abs(once.weights - twice.weights).max() < 1e-6


def test_the_solution_of_many_examples_needs_little_more_memory_than_they_take():
    rows = np.random.default_rng(3).normal(size=(1500, 400))
    rows[:700] = rows[0]  # many copies of one text
    matrix = (rows @ rows.T / 400 + 0.3 * np.eye(1500)).astype(np.float32)
    inverse = np.linalg.inv(matrix.astype(np.float64))
    tracemalloc.start()
    language_id.invert_root(matrix)
    extra = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert extra < matrix.nbytes
    assert np.abs(matrix.T @ matrix - inverse).max() < 1e-3


def test_codewords_differ_in_many_bits():
    codes = language_id.codewords(12)
    assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= 8


def test_personal_data(spark):
    # Invented contacts; the card and account numbers are the usual examples with valid check digits.
    texts = {
        1: "write to a.b@c.example.org or +1 (555) 010-2345, not 300.1.1.1 but 10.0.0.1",
        2: "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        3: "IBAN DE89 3704 0044 0532 0130 00 é social security 123-45-6789",
        4: "part number 123-45-6789",
    }
    docs = spark.createDataFrame([*texts.items(), *ODD], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_spans(docs).collect()}
    got = {i: [(s.kind, texts[i][s.start : s.end]) for s in found[i]] for i in texts}
    assert got == {
        1: [("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-2345")],
        2: [("card", "4111 1111 1111 1111")],
        3: [("iban", "DE89 3704 0044 0532 0130 00"), ("ssn", "123-45-6789")],
        4: [],
    }
    assert all(found[i] == [] for i, _ in ODD)
    redacted = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert redacted[1] == "write to [EMAIL] or [PHONE], not 300.1.1.1 but [IP]"
    assert {i: redacted[i] for i, _ in ODD} == dict(ODD)


def test_account_numbers_end_where_their_country_says(spark):
    # The usual examples with valid check digits, and one of a made-up country; no real accounts.
    german, british, other = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "ZZ33 1234 5678 9012 345"
    texts = [f"{german} BIC: COBADEFFXXX", f"{british} 12 LONDON", f"XY12 {german} 7", f"{german} {british}", f"{other}.", f"{german}1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [s.value for s in r.spans if s.kind == "iban"] for r in personal_data.find_spans(docs).collect()}
    assert got == {0: [german], 1: [british], 2: [german], 3: [german, british], 4: [other], 5: []}
    assert personal_data.redact(docs.where("doc_id = 0")).first().text == "[IBAN] BIC: COBADEFFXXX"
