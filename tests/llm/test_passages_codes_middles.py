"""Benchmark passages, vector codes and moved middles against direct versions, on small invented rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from tickerlake.llm import decontamination, fill_in_middle, queries, vector_codes

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def items():
    draw = random.Random(1)
    few = [" ".join(draw.choice("abcd") for _ in range(draw.randint(10, 40))) for _ in range(30)]
    return [*enumerate(few), (30, "Eins, zwei: DREI!"), (31, "ß"), (32, ""), (33, None), (34, few[3]), (2, few[2]), (None, few[5] + " x"),
            (35, "a b a b a b a b a b a b a b")]


@pytest.fixture(scope="module")
def texts(items):
    draw = random.Random(2)
    some = [" ".join(draw.choice("abcd") for _ in range(draw.randint(1, 60))) for _ in range(60)]
    quotes = [f"{a} q {text.upper()}\n-- {b}" for a, b, (_, text) in zip(some, some[9:], items) if text]
    odd = [None, "", " \n\t", "ß", "eins zwei... drei", "eins zwei", "<P> a b", "x" * 5000, "\x1c漢字　 \U0001f642 ", "a b " * 20000, " lead", "trail \n"]
    return [*enumerate([*some, *quotes, *odd, *some[:5]])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, items, texts):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = np.random.default_rng(4)
    vectors = [(i, v.astype("float32").tolist(), None if i % 7 == 0 else i % 3) for i, v in enumerate(rng.normal(size=(300, 32)) * 0.3)]
    vectors += [(900, vectors[5][1], 1), (901, None, 1), (902, [None] * 32, 1), (903, [float("nan")] * 32, 1), (904, [float("inf")] * 32, 2), (905, [0.0] * 32, 2)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path


def _hits(text, items, window=10):
    words, hit, found = _words(text), set(), set()
    places = {}
    for k in range(1, window + 1):
        for i in range(len(words) - k + 1):
            places.setdefault(tuple(words[i : i + k]), []).append(i)
    for name, item in items:
        own = _words(item)
        k = min(window, len(own))
        for at in range(len(own) - k + 1 if k else 0):
            for i in places.get(tuple(own[at : at + k]), ()):
                hit.update(range(i, i + k))
                found.update([] if name is None else [str(name)])
    return words, hit, sorted(found)


@pytest.mark.parametrize("part_words", [200_000, 200])
def test_passages_equal_a_search_for_every_window(spark, folder, items, texts, part_words):
    docs, benchmark = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "benchmark"))
    found = decontamination.find_items(docs, benchmark, keep=("doc_id",), part_words=part_words).collect()
    assert len(found) == len(texts)
    for row in found:
        words, hit, names = _hits(dict(texts)[row.doc_id], items)
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), names), row.doc_id
        assert (row.rest is None) == (not hit)
        assert row.rest is None or _words(row.rest) == [w for i, w in enumerate(words) if i not in hit]


def test_overlap_query(spark, folder, items, texts):
    got = {r.doc_id: r for r in queries.benchmark_overlaps(spark, folder).collect()}
    for key, text in texts:
        words, hit, names = _hits(text, items)
        row = got[key]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (
            len(words), len(hit), len(names), _sha(",".join(names)), bool(hit))


def test_longest_match_is_the_longest_shared_run(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f g h"), (2, "c d e x y")], "item_id long, text string")
    docs = spark.createDataFrame([("b c d e f z c d e x",), ("y c d",), (None,)], "text string")
    found = decontamination.find_items(docs, benchmark, keep=("text",), window=4).collect()
    # Chains shorter than a window are never looked at, so shorter matches count as none.
    assert [(r.longest, r.n_hit, r["items"]) for r in found] == [(5, 9, ["1", "2"]), (0, 0, []), (0, 0, [])]


def test_removed_passages_leave_clean_rows_alone(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    benchmark = spark.createDataFrame([(7, passage)], "item_id long, text string")
    rows = [(1, f"Some words before it: {passage}. And these {'stay ' * 9}", 1), (2, f"x {passage}", 2), (3, "Clean  text.", 3), (4, None, 4)]
    docs = spark.createDataFrame(rows, "n_hit long, text string, rest int")
    left = decontamination.remove_items(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(left.collect()) == [(1, f"Some words before it: And these {'stay ' * 9}", 1), (3, "Clean  text.", 3), (4, None, 4)]
    assert decontamination.remove_items(docs, benchmark.limit(0)).count() == 4
    assert decontamination.remove_items(docs.limit(0), benchmark).count() == 0


def _codes(rows):
    """Codes, errors and codebooks by trying every entry."""
    kept = sorted((i, np.floor(np.array(v, float) * 256).astype(int)) for i, v, _ in rows if v and all(x is not None and np.isfinite(x) for x in v))
    parts = np.array([v for _, v in kept]).reshape(len(kept), 16, -1).swapaxes(0, 1)
    books = parts[:, :64].copy()
    for turn in range(3):
        away = ((parts[:, :, None] - books[:, None]) ** 2).sum(3)
        best = away.argmin(2)
        for p, e in np.ndindex(*books.shape[:2]) if turn < 2 else ():
            if (best[p] == e).any():
                books[p, e] = parts[p][best[p] == e].sum(0) // (best[p] == e).sum()
    return {i: (bytes(best[:, n].tolist()).hex(), int(away.min(2)[:, n].sum())) for n, (i, _) in enumerate(kept)}, _sha(",".join(map(str, books.ravel())))


def test_codes_equal_those_of_a_full_search(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    codes, digest = _codes(rows)
    label = {i: c for i, _, c in rows}
    got = queries.compressed_vectors(spark, folder).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == codes and len(got) == len(codes) == 302
    assert all(r.codebooks_sha256 == digest and r.label_error == sum(e for i, (_, e) in codes.items() if label[i] == label[r.vec_id]) for r in got)


def test_decoded_vectors_are_as_far_off_as_stated(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    books = vector_codes.train(rows, "vec_id", "embedding", parts=8, entries=20)
    coded = vector_codes.encode(rows, "embedding", books, keep=("vec_id", "embedding", "error"))
    for r in vector_codes.decode(coded, books, keep=("embedding", "error")).collect():
        assert ((np.floor(np.array(r.embedding) * 256) - np.array(r.vector) * 256) ** 2).sum() == r.error
    none = vector_codes.train(rows.limit(0), "vec_id", "embedding")
    assert vector_codes.encode(rows, "embedding", none, keep=("vec_id",)).count() == 0


def test_middles_follow_the_key_and_come_back(spark, folder, texts):
    got = {r.doc_id: r for r in queries.middles_moved(spark, folder).collect()}
    forms = set()
    for key, text in texts:
        text = text or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        h = [int(_sha(f"42:{key}")[8 * i : 8 * i + 8], 16) for i in range(4)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        if not text or "<P>" in text or h[2] % 100 >= 50:
            true = ("plain", None, None, text)
        elif h[3] % 100 < 80:
            true = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            true = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        row = got[key]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (len(units), *true[:3])
        assert (row.output_sha256, row.restored_sha256) == (_sha(true[3]), _sha(text))
        forms.add(row.form)
    assert forms == {"plain", "spm", "psm"}


def test_ranks_are_looked_up_exactly():
    rng = np.random.default_rng(6)
    for steps in (np.empty(0, int), rng.integers(1, 12, 50_000), rng.pareto(0.7, 3000).astype(int) + 1, np.repeat([1, 900], 2000)):
        offsets = np.concatenate([[0], np.cumsum(steps)])
        index = fill_in_middle.RankIndex(offsets)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert len(fill_in_middle.RankIndex(np.arange(0, 70_000, 7)).first) == 1
