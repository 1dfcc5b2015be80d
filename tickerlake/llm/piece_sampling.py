"""Sampled segmentations of text into SentencePiece pieces, and lossless decoding.

Forward filtering, backward sampling: a forward pass over the lattice of all pieces that fit
a word sums the weights of the segmentations of each of its beginnings; a backward pass then
draws pieces from the end, each with its exact probability. The draws depend only on the
row's key, the seed and the position, so a rerun gives the same pieces. Pieces never cross
the start of a word, so the forward pass is done once for equal words of a block, and the
backward pass for all words together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerlake.llm.text import mix, powers, with_kept

_SPACE = 0x2581  # stands for a space in the vocabulary
_LITERAL = 0x110000  # a space mark that is in the text itself; spelled in bytes
_BLOCK_CHARS = 1 << 20


class Vocabulary(NamedTuple):
    pieces: list[str]
    weights: np.ndarray  # of every piece in a segmentation; 0 for pieces that no text has
    first_byte: int  # id of the piece for byte 0


def read_vocabulary(model_file: str, sharpness: float = 1.0) -> Vocabulary:
    """Pieces of a SentencePiece BPE model.

    Its scores are ranks. They become weights by Zipf's law, raised to ``sharpness``: the
    higher, the more often the best segmentation is drawn.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids])
    ranks = np.array([-model.get_score(i) for i in ids])
    weights = np.where(plain, (10 + np.maximum(ranks, 0)) ** -sharpness, 0)
    return Vocabulary([model.id_to_piece(i) for i in ids], weights, model.piece_to_id("<0x00>"))


def _char_codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Sampler:
    """Segments blocks of texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        usable = np.flatnonzero(vocabulary.weights > 0)
        codes = [_char_codes(vocabulary.pieces[i]) for i in usable]
        self.longest = max(map(len, codes))
        hashes = np.array([self._hashes(c, np.array([0]), np.array([len(c)]))[0] for c in codes], np.uint64)
        # Open addressing: a piece lies at its hash's slot or shortly after it.
        bits = 18
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.ids = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int32)
        for h, piece in zip(hashes, usable):
            slot = int(h >> self.shift)
            while self.ids[slot] >= 0:
                slot = (slot + 1) & self.mask
            self.keys[slot], self.ids[slot] = h, piece

    @staticmethod
    def _prefixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums from which the hash of any stretch follows: ``mix((sums[end] - sums[start]) * inverse[start])``."""
        power, inverse = powers(1 << max(4, (len(codes) - 1).bit_length()))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[: len(codes)], out=sums[1:])
        return sums, inverse

    def _hashes(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums, inverse = self._prefixes(codes)
        return mix((sums[ends] - sums[starts]) * inverse[starts])

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        slot = (hashes >> self.shift).astype(np.int64)
        found = self.ids[slot]
        # An empty slot ends the search; another piece there sends it on.
        open_ = np.flatnonzero((found >= 0) & (self.keys[slot] != hashes))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            found[open_] = self.ids[slot[open_]]
            open_ = open_[(found[open_] >= 0) & (self.keys[slot[open_]] != hashes[open_])]
        return found

    def __call__(self, texts: list[str], keys: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, and where each text's pieces begin, with the end."""
        parts = []
        for text in texts:
            own = _char_codes(" " + text) if text else np.empty(0, np.uint32)
            parts.append(np.where(own == _SPACE, _LITERAL, np.where(own == 32, _SPACE, own)).astype(np.uint32))
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        codes = np.concatenate(parts) if parts else np.empty(0, np.uint32)
        n = len(codes)
        if not n:
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        space = codes == _SPACE
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], n)
        _, first, word = np.unique(self._hashes(codes, starts, ends), return_index=True, return_inverse=True)
        # Distinct words side by side, the longest first, so that those still open are a prefix.
        sizes = (ends - starts)[first]
        order = np.argsort(-sizes, kind="stable")
        sizes, heads = sizes[order], starts[first][order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        word = place[word]
        base = np.concatenate([[0], np.cumsum(sizes)])
        flat = codes[np.repeat(heads - base[:-1], sizes) + np.arange(base[-1])]
        chance, piece = self._forward(flat, base, sizes)

        # Backward: all words of the block at once, one piece each in a step.
        who = keys.astype(np.int64).view(np.uint64)[np.searchsorted(bounds, starts, "right") - 1]
        where = (starts - bounds[np.searchsorted(bounds, starts, "right") - 1]).astype(np.uint64)
        out = np.full(n, -1, np.int32)
        left, at = ends - starts, np.arange(len(starts))
        while len(at):
            end = base[word[at]] + left[at] - 1
            draw = mix(mix(who[at] + np.uint64(seed)) + (where[at] + left[at].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15))
            draw = (draw >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
            size = np.minimum((draw[:, None] >= chance[end]).sum(axis=1), chance.shape[1] - 1)
            out[starts[at] + left[at] - 1] = piece[size, end]
            left[at] -= size + 1
            at = at[left[at] > 0]
        spots = np.flatnonzero(out >= 0)
        return self._spell(out[spots], codes[spots], np.searchsorted(spots, bounds))

    def _forward(self, flat: np.ndarray, base: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every position, the cumulative chances of the lengths of the piece that ends there, and the pieces."""
        n, longest = len(flat), min(self.longest, int(sizes.max(initial=1)))
        room = np.arange(1, n + 1) - np.repeat(base[:-1], sizes)
        sums, inverse = self._prefixes(flat)
        known = np.append(self.vocabulary.weights, 0).astype(np.float32)  # the last is that of piece -1
        piece, weight = np.full((longest, n), -1, np.int32), np.zeros((longest, n), np.float32)
        end = np.arange(1, n + 1)
        for length in range(1, longest + 1):
            end = end[room[end - 1] >= length]
            found = self._find(mix((sums[end] - sums[end - length]) * inverse[end - length]))
            piece[length - 1, end - 1] = found
            weight[length - 1, end - 1] = known[found]
        # Characters without a piece are spelled in bytes.
        unknown = piece[0] < 0
        piece[0, unknown], weight[0, unknown] = 0, known[known > 0].min() ** 2
        weight = np.ascontiguousarray(weight.T)
        chance = np.empty((n, longest), np.float32)
        before = np.zeros((len(sizes), longest))
        before[:, 0] = 1
        active = len(sizes)
        for step in range(int(sizes.max(initial=0))):
            active = int(np.searchsorted(-sizes[:active], -step, "left"))
            at = base[:active] + step
            added = np.cumsum(before[:active] * weight[at], axis=1)
            total = added[:, -1:]
            chance[at] = added / total
            # Only ratios within reach matter: the newest sum is scaled to 1.
            before[:active, 1:] = before[:active, :-1] / total
            before[:active, 0] = 1
        return chance, piece

    def _spell(self, ids: np.ndarray, codes: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace the marker 0 by the byte pieces of its character."""
        unknown = np.flatnonzero(ids == 0)
        code = np.where(codes[unknown] == _LITERAL, _SPACE, codes[unknown]).astype(np.int64)
        width = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        counts = np.ones(len(ids), np.int64)
        counts[unknown] = width
        offsets = np.concatenate([[0], np.cumsum(counts)])
        out = np.repeat(ids, counts)
        for total in range(1, 5):
            own = width == total
            for k in range(total):
                rest = code[own] >> (6 * (total - 1 - k))
                lead = (0, 0xC0, 0xE0, 0xF0)[total - 1]
                byte = rest | lead if k == 0 else (rest & 0x3F) | 0x80
                out[offsets[unknown[own]] + k] = self.vocabulary.first_byte + byte
        return out.astype(np.int32), offsets[begin]


def encode(docs: DataFrame, vocabulary: Vocabulary, key: str, text: str = "text", keep: tuple[str, ...] = (), seed: int = 0) -> DataFrame:
    """Columns ``keep`` and ``piece_ids``, a segmentation drawn for the row by its ``key`` (a long).

    Null texts give null, empty ones an empty list. Rows with equal key and text get equal pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    keep, schema = with_kept(docs, keep, "piece_ids array<int>")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(shared.value)
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch.column(text)), 0).to_numpy().astype(np.int64)
            keys = pc.fill_null(batch.column(key), 0).to_numpy()
            block = np.cumsum(sizes) // _BLOCK_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(sizes)]
            for first, last in zip(cuts[:-1], cuts[1:]):
                rows = batch.slice(first, last - first)
                ids, begin = sampler(pc.fill_null(rows.column(text), "").to_pylist(), keys[first:last], seed)
                mask = pa.array(rows.column(text).is_null().to_numpy(zero_copy_only=False))
                pieces = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(ids), mask=mask)
                yield pa.record_batch([*(rows.column(c) for c in keep), pieces], names=[*keep, "piece_ids"])

    return docs.select(*dict.fromkeys([*keep, key, text])).mapInArrow(apply, schema)


def decode(rows: DataFrame, vocabulary: Vocabulary, keep: tuple[str, ...] = (), pieces: str = "piece_ids") -> DataFrame:
    """Columns ``keep`` and ``text``, exactly the text that was encoded; null lists give null."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    keep, schema = with_kept(rows, keep, "text string")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        spelled = [p.replace(chr(_SPACE), " ").encode() for p in v.pieces]
        spelled[v.first_byte : v.first_byte + 256] = [bytes([b]) for b in range(256)]
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [None if ids is None else b"".join(map(spelled.__getitem__, ids.tolist()))[1:].decode()
                         for ids in (s.values.to_numpy() if s.is_valid else None for s in batch.column(pieces))]
                yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(texts, pa.string())], names=[*keep, "text"])

    return rows.select(*dict.fromkeys([*keep, pieces])).mapInArrow(apply, schema)
