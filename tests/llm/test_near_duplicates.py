"""Similarity joins and searches against brute force, on small invented rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import graph_search, lattice_dedup, linking, membership, shingle_join


def _smallest_reachable(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 32))
    rows = [(i, (base[i % 40] + rng.normal(size=32) * (i // 40) * 0.04).astype("float32").tolist(), i % 2) for i in range(240)]
    rows += [(900, rows[5][1], 1), (901, rows[5][1], None), (902, None, 1), (903, [0.0] * 32, 1), (904, [float("nan")] * 32, 1), (905, [], 1)]
    return rows


def test_vector_links_equal_brute_force(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in lattice_dedup.near_duplicates(df, "vec_id", "embedding", "label").collect()}
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, label in vectors if label is not None and i not in range(902, 906)}
    kind = {i: label for i, _, label in vectors}
    links = [(a, b) for a in unit for b in unit if a < b and kind[a] == kind[b] and unit[a] @ unit[b] >= 0.98]
    label = _smallest_reachable(got, links)
    assert len(links) > 100 and len(got) == len(vectors)
    assert all(r.component_id == label[i] and r.n_links == sum(i in pair for pair in links) for i, r in got.items())
    assert lattice_dedup.near_duplicates(df.limit(0), "vec_id", "embedding", "label").count() == 0


def test_nearest_vectors_equal_brute_force_for_a_small_table(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    found = graph_search.nearest_rows(df, "vec_id", "embedding", df.vec_id % 50 == 0).collect()
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, _ in vectors if i not in range(902, 906)}
    true = {q: sorted((-round(float(unit[q] @ v), 12), i) for i, v in unit.items() if i != q)[:5] for q in unit if q % 50 == 0}
    hits = sum((-round(r.score, 12), r.vec_id) in true[r.query_id] for r in found)
    assert len(found) == 5 * len(true) and hits >= 0.9 * len(found)
    assert graph_search.nearest_rows(df.limit(0), "vec_id", "embedding", df.vec_id % 50 == 0).count() == 0


def test_queries_in_small_clusters_find_enough_neighbours(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 16)) * 3
    cluster = [0] * 3 + [1 + i % 11 for i in range(3997)]
    rows = [(i, (centres[c] + rng.normal(size=16) * 0.05).tolist()) for i, c in enumerate(cluster)]
    rows += [(5000 + i, [1.0, float(i)]) for i in range(3)]  # only two others of their length
    found = graph_search.nearest_rows(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding",
                                      F.col("vec_id").isin(0, 1, 2, 3, 4, 5000)).collect()
    assert {q: [r.rank for r in found if r.query_id == q] for q in (0, 1, 2, 3, 4, 5000)} == {
        **{q: [1, 2, 3, 4, 5] for q in range(5)}, 5000: [1, 2]}
    assert {r.vec_id for r in found if r.query_id == 0 and r.rank < 3} == {1, 2}


def test_text_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = []
    for size in (3, 5, 9, 14, 30, 80, 300):
        for _ in range(4):
            words = rng.integers(0, 5000, size).tolist()
            for changes in range(6):
                new = list(words)
                for _ in range(changes * size // 120 + (changes > 3)):
                    new[rng.integers(size)] = int(rng.integers(9000))
                texts.append(" ".join(f"W{w}" for w in new))
    rows = [*enumerate(texts), (900, None), (901, ""), (902, " \n"), (903, texts[0].lower())]
    got = {r.doc_id: r for r in shingle_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = _smallest_reachable(sets, links)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), label[i]) for i, s in sets.items()}


def test_rows_go_only_for_a_similar_one_that_stays(spark):
    # A text that changes by two words at a time, so that its ends have nothing in common; with copies, and empty texts.
    rows = [(i, " ".join(f"w{k}" for k in range(2 * i, 2 * i + 60))) for i in range(12)]
    rows += [(100 + i, rows[i][1].upper()) for i in range(0, 12, 3)] + [(200, None), (201, "")]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "id long, text string, first long")
    kept = [r.id for r in shingle_join.distinct_texts(docs, "id", "first").collect()]
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t in rows for w in [(t or "").lower().split()]}
    near = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    assert len(set(kept)) == len(kept) and {0, 200, 201} <= set(kept)
    assert not any(near(a, b) for a in kept for b in kept if a < b)
    assert all(any(near(i, k) for k in kept) for i in sets if i not in kept)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in linking.components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 140), 100)}


def test_rows_are_picked_by_their_keys(spark):
    rows = spark.createDataFrame([(i % 50 if i % 7 else None, "x" * i) for i in range(300)], "key long, text string")
    keys = spark.createDataFrame([(k,) for k in (3, 3, 8, 49, 1000, None)], "key long").distinct()
    inside = [r for r in rows.collect() if r.key in (3, 8, 49)]
    assert sorted(membership.matching_rows(rows, "key", keys).collect()) == sorted(inside)
    others = membership.other_rows(rows, "key", keys)
    assert others.columns == rows.columns and sorted(others.collect(), key=str) == sorted(
        [r for r in rows.collect() if r.key not in (3, 8, 49)], key=str)
    assert membership.other_rows(rows, "key", keys.limit(0)).count() == 300
    assert membership.matching_rows(rows, "key", keys.limit(0)).count() == 0
