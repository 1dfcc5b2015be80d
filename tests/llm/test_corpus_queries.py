"""The corpus queries on a small folder, against plain Python. All texts and contacts are made up for these tests."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickerlake.llm import queries

TEXTS = [
    None, "", " \n", "same text", "same text", "Größe 漢字 🙂 " * 40, "word " * 3000,
    "mail a.b@c.example.org, x@y or +1 (555) 010-2345; hosts 10.0.0.1, 300.1.1.1 and 1.2.3.4.5",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111; call +12 34 or +49 30 1234567",
    "é before 192.168.0.255 and q_r%s@mail.example.com.",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "en", "web") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return str(path)


def _valid(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        return 13 <= len(digits) <= 19 and (doubled + sum(digits[::-2])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_equals_a_plain_search(spark, folder):
    for row in queries.document_personal_data(spark, folder).collect():
        text = TEXTS[row.doc_id] or ""
        spans = {k: [m.span() for m in re.finditer(p, text) if _valid(k, m.group())] for k, p in PATTERNS.items()}
        assert {k: row[f"n_{k}"] for k in spans} == {k: len(s) for k, s in spans.items()}
        listed = ",".join(f"{k}:{a}:{b}" for k, s in spans.items() for a, b in s)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def test_shards_state_sizes_and_checksums(spark, folder):
    rows = queries.document_shards(spark, folder, shards=4).collect()
    texts = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in texts.items()}
    shards = {r.doc_id: r.shard for r in rows}
    assert shards[0] == shards[1] and shards[3] == shards[4] and set(shards.values()) <= set(range(4))
    for shard in set(shards.values()):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_sequences_hold_every_id_once(spark, folder):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, rows = Tokenizer.from_file(file), queries.packed_sequences(spark, folder, file).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces)
    assert all(r.length <= 1024 and r.length & (r.length - 1) == 0 and r.offset == 0 for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_held_out_rows_follow_the_id_alone(spark, folder):
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(TEXTS))], "doc_id long, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    toxic = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    spoken = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    places = {i: zlib.crc32(str(i).encode()) for i in range(len(TEXTS))}
    assert {i: r.held_out for i, r in toxic.items()} == {i: p % 5 == 0 for i, p in places.items()}
    assert {i: r.held_out for i, r in spoken.items()} == {i: p % 4 == 2 for i, p in places.items()}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in toxic.values())
    assert {i for i, r in spoken.items() if r.lang_pred == "und"} == {0, 1, 2}
