"""Shards, token sequences, pieces, page texts and the whole pipeline, on small invented rows."""

import itertools
import os
from time import process_time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickerlake.llm import packing, page_text, piece_sampling, sharding
from tickerlake.llm.page_layouts import MARK, practice_page

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names the folder of tokenizer files")
TEXTS = [(1, "It's 12 o'clock,  said\n\nthe café owner."), (2, None), (3, ""), (4, "漢字 \U0001f642 ▁x\x1c\xa0y"), (5, "word " * 3000),
         (6, "x" * 5000), (7, "<|endoftext|> a"), (8, "It's 12 o'clock,  said\n\nthe café owner.")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string")


def test_shards_keep_groups_and_are_even(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 1700).cast("string").alias("group"), (F.col("id") % 97 + 1).alias("size"))
    got = sharding.assign_shards(rows, 7).toPandas()
    assert got.groupby("group").shard.nunique().max() == 1
    loads = got.groupby("shard")["size"].sum()
    assert len(loads) == 7 and loads.max() - loads.min() < 0.01 * loads.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    assert sharding.assign_shards(rows.limit(0), 7).count() == 0


@needs_files
def test_sequences_hold_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(docs, file, keep=("doc_id",)).toPandas().sort_values("start")
    assert pieces.sequence_id.is_unique and all(n <= 1024 and n & (n - 1) == 0 for n in pieces.length)
    for key, text in TEXTS:
        ids = np.frombuffer(b"".join(pieces[pieces.doc_id == key].ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@needs_files
def test_a_tokenizer_with_other_settings_gives_its_own_ids():
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        encode = packing.Encoder(f.read())
    text = "It's  12 O'clock, said the owner."
    assert np.frombuffer(encode(text), "<u4").tolist() == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids


@needs_files
def test_new_words_are_encoded_faster_than_by_the_tokenizer_and_alike():
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as f:
        encode = packing.Encoder(f.read())
    # Made-up words; none occurs twice.
    words = [" " + "".join(parts) for parts in itertools.product(("vel", "zôr", "qui"), "aeiou", "bdfgk", "aeiou", "lmnrs", "éioux")]
    spent = {encode.encode: [], encode.words.__getitem__: []}
    for _ in range(5):
        encode.words.clear()
        for way, times in spent.items():
            began = process_time()
            ids = [way(word) for word in words]
            times.append(process_time() - began)
            assert b"".join(ids) == encode.encode("".join(words))
    whole, quick = (min(times) for times in spent.values())
    assert quick < 0.8 * whole


@needs_files
def test_added_words_of_a_tokenizer_are_found_across_spaces():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    tokenizer.add_tokens(["new york"])
    text = "a new york morning"
    ids = np.frombuffer(packing.Encoder(tokenizer.to_str())(text), "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


@needs_files
def test_sequences_lie_in_folders_of_equal_length(spark, docs, tmp_path):
    pieces = packing.pack(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json"), keep=("doc_id",)).checkpoint()
    packing.write_by_length(pieces, str(tmp_path / "sequences"))
    assert {int(p.name.split("=")[1]) for p in (tmp_path / "sequences").glob("length=*")} == {r.length for r in pieces.collect()}
    stored = spark.read.schema(pieces.schema).parquet(str(tmp_path / "sequences")).select(*pieces.columns)
    assert sorted(stored.collect()) == sorted(pieces.collect())


@needs_files
def test_sampled_pieces_decode_to_the_text_and_follow_the_key(docs):
    vocabulary = piece_sampling.read_vocabulary(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    encoded = piece_sampling.encode(docs, vocabulary, "doc_id", keep=("doc_id",))
    assert [(r.doc_id, r.text) for r in piece_sampling.decode(encoded, vocabulary, keep=("doc_id",)).orderBy("doc_id").collect()] == TEXTS
    first = {r.doc_id: r.piece_ids for r in encoded.collect()}
    assert first == {r.doc_id: r.piece_ids for r in encoded.repartition(3).collect()}
    # Segmentations come up as often as their weights say.
    sampler, drawn = piece_sampling.Sampler(vocabulary), 20_000
    ids, begin = sampler(["her"] * drawn, np.arange(drawn), 0)
    whole = (np.diff(begin) == 1).mean()
    weight = dict(zip(vocabulary.pieces, vocabulary.weights))
    parts = [["▁her"], ["▁", "her"], ["▁h", "er"], ["▁he", "r"], ["▁", "h", "er"], ["▁", "he", "r"], ["▁h", "e", "r"],
             ["▁", "h", "e", "r"]]
    odds = [np.prod([weight.get(p, 0) for p in part]) for part in parts]
    assert abs(whole - odds[0] / sum(odds)) < 0.02


def test_main_text_of_pages_with_new_layouts():
    trees = page_text.train(300)
    right = 0
    for seed in range(9000, 9060):
        page = page_text.Page(practice_page(seed))
        want = [t.replace(MARK, "") for t in page.text if t and MARK in t]
        page.text = [t.replace(MARK, "") if t else t for t in page.text]
        right += page_text.main_text(page, trees.log_odds(page_text.node_features([page]))) == "\n\n".join(want)
    assert right >= 54


def test_odd_pages(spark):
    trees = page_text.train(50)
    pages = [None, "", "<p", "<script>x</p>", "<div>" * 3000, "<!-- only", "</p></div>"]
    got = page_text.extract(spark.createDataFrame([(p,) for p in pages], "html string"), trees).collect()
    assert len(got) == len(pages) and all(r.text is not None for r in got)


@pytest.mark.parametrize("head", [
    "<head><title>A title</title><meta charset=utf-8><body>",
    "<head><title>A title</title><link rel=icon href=x>",
    "<head><script>for (i = 0; i<n; i++) {} // don't</script></head><body>",
    "<head><STYLE>a<b { } /* don't */</STYLE><body>",
    "<head></head><body><template><script>i<n; // don't</script></template>",
])
def test_text_after_any_head(head):
    page = page_text.Page(f"<html>{head}<p>It's the first.</p><p>It's the last.</p></html>")
    assert [t for t in page.text if t] == ["It's the first.", "It's the last."]


@needs_files
def test_pipeline_on_odd_rows(spark, tmp_path):
    # Made-up documents; the contact is invented.
    text = "the quick brown fox jumps over the lazy dog near the old river bank today"
    rows = [(1, text, "en", 5), (2, text + " again", "en", 6), (3, None, "en", 7), (4, "", None, 8), (5, f"mail me at x@y.example {text[::-1]}", None, 9),
            (6, "you grobl " + text[::-1].upper(), "en", 1)]
    rows += [(i, f"plain number{i} words{i} of{i} no{i} harm{i} at{i} all{i}" + " grobl" * (i % 2), "en", 0) for i in range(20, 80)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, i % 2) for i in range(20, 80)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, str(tmp_path)).collect(), docs.schema)
        assert kept.columns == docs.columns
    found = {r.doc_id: r for r in kept.collect()}
    assert set(found) == {1, 5, *range(20, 80, 2)}
    assert "[EMAIL]" in found[5].text and found[5].score == 9
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(found)


def test_different_texts_stay_whatever_their_ids(spark, tmp_path):
    texts = [" ".join(f"{c}{k}" for k in range(30)) for c in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, texts[4] + " more"), (None, texts[4]), (3, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows[:5], rows[7]], key=str)


def test_documents_stay_without_languages_and_labels_to_learn_from(spark, tmp_path):
    rows = [(1, "some words", None), (2, "слова", None), (3, "12 !?", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    spark.createDataFrame([(1, None), (77, 1)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    lettered = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert sorted(map(tuple, lettered.collect())) == rows[:2]
    assert corpus_pipeline.drop_toxic(spark, lettered, str(tmp_path)).count() == 2
