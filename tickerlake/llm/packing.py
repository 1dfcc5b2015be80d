"""Token sequences of power-of-two length that never cross documents.

Every document is tokenized, closed with an end token, and cut into pieces whose lengths are
the powers of two that add up to its own: as many of the longest as fit, then one for each
remaining binary digit. A piece is a sequence of its own, so nothing is padded. ``write_by_length``
puts sequences of equal length into a folder of their own, from which batches are drawn.
"""

from __future__ import annotations

import json
import re
from codecs import charmap_decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.memory import giving_back
from tickerlake.llm.text import with_kept

# Latin-1 letters and digits; a text with other characters is left to the tokenizer itself.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_NUMBERS = "0-9²³¹¼½¾"
_WHITE = r"\t-\r\x20"
_BEYOND = re.compile(rf"[^\t-\r\x20-\x7e¡-ÿ]|\xad")
_SPLIT = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_WHITE}{_LETTERS}{_NUMBERS}]+"
    rf"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)
_REMEMBERED = 400_000


def _byte_letters() -> str:
    """The character that stands for each byte in a byte-level vocabulary: its own in Latin-1 if visible, else one from 256 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in seen else next(others)) for b in range(256))


_LETTER_OF_BYTE = _byte_letters()
# The settings that split texts in this way.
_SPLITTER = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


class _Words(dict):
    """Token ids of split words as little-endian bytes, made on first use."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = out = self.encode(word)
        return out


class Encoder:
    """A tokenizer's ids of whole texts.

    If it is a byte-level BPE with the usual splitting, words met before are looked up, and new ones go straight to its
    merges: splitting them again and tracking where each token lies in the text takes the tokenizer longer than merging.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.encode = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        merge = tokenizer.model.tokenize
        self.words = _Words(lambda word: np.array(
            [token.id for token in merge(charmap_decode(word.encode(), "strict", _LETTER_OF_BYTE)[0])], "<u4").tobytes())
        settings = json.loads(tokenizer_json)
        usual = settings["normalizer"] is None and settings["post_processor"] is None and settings["model"]["type"] == "BPE"
        whole = settings.get("truncation") is None and settings.get("padding") is None
        plain = all(token["special"] for token in settings.get("added_tokens", ()))
        self.by_word = usual and whole and plain and _SPLITTER.items() <= (settings["pre_tokenizer"] or {}).items()

    def __call__(self, text: str) -> bytes:
        if not self.by_word or _BEYOND.search(text):
            return self.encode(text)
        return b"".join(map(self.words.__getitem__, _SPLIT.findall(text)))


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``tokens``, longest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_file: str, keep: tuple[str, ...] = (), text: str = "text",
         longest: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: ``keep``, ``start``, ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (always 0, as a piece fills its sequence).

    ``longest`` must be a power of two. Null and empty texts are one piece of the end token.
    ``tokenizer_file`` is read once, here; tasks get its content.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    keep, schema = with_kept(docs, keep, "start long, length long, ids binary, doc_tokens long")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows, starts, lengths, ids, totals = [], [], [], [], []
                for i, value in enumerate(pc.fill_null(batch.column(text), "")):
                    tokens = encode(value.as_py()) + end
                    start, total = 0, len(tokens) // 4
                    for length in binary_lengths(total, longest):
                        rows.append(i)
                        starts.append(start)
                        lengths.append(length)
                        ids.append(tokens[4 * start : 4 * (start + length)])
                        totals.append(total)
                        start += length
                yield pa.record_batch(
                    [*(batch.column(c).take(pa.array(rows, pa.int64())) for c in keep), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()), pa.array(totals, pa.int64())],
                    names=[*keep, "start", "length", "ids", "doc_tokens"],
                )

    pieces = docs.select(*dict.fromkeys([*keep, text])).mapInArrow(giving_back(cut), schema)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_by_length(pieces: DataFrame, path: str) -> None:
    """Write sequences in one folder per length; reading a single length touches only its files."""
    pieces.write.partitionBy("length").parquet(path)
