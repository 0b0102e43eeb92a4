"""Exact, fast encoding of texts with a byte-level BPE tokenizer.

Its splitting rule never joins text across a space that a visible character follows.  Texts
are cut before such spaces, every distinct piece is encoded once, and the ids are put
together again: the same ids as for the whole text, at a fraction of the time.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from featuremill.llm.textops import word_hashes

KEPT_PIECES = 3_000_000
# Bytes that may begin white space, ASCII or not.  A space before one of them is no cut.
_BLANK = np.zeros(256, bool)
_BLANK[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def _byte_letters() -> dict[int, str]:
    """The visible character that byte-level BPE writes for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceEncoder:
    """Encodes texts, keeping the ids of pieces seen before.

    Pieces are found by their 64-bit hashes and then compared byte by byte, so pieces with
    equal hashes get their own ids.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        if not isinstance(self._tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel) or self._tokenizer.normalizer:
            raise ValueError("the tokenizer must split at the byte level, without a normalizer")
        self._letters = _byte_letters()
        self._reset()

    def _reset(self) -> None:
        self._keys, self._starts, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._ids, self._used = np.zeros(1 << 20, np.uint32), 0
        self._text, self._text_used = np.zeros(1 << 20, np.uint8), 0
        self._text_starts, self._text_sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode_new(self, pieces: list[str]) -> list[list[int]]:
        out: list = [None] * len(pieces)
        rest, model = [], self._tokenizer.model
        ends = {end: model.token_to_id(end) for end in ".,"}
        for i, piece in enumerate(pieces):
            end = ends.get(piece[-1:])
            word = piece[1:-1] if end is not None else piece[1:]
            # One word of Latin letters needs no splitting, only the signs that stand for its bytes.
            if piece[0] == " " and word.isalpha() and (word.isascii() or max(word) < "ɐ"):
                shown = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
                ids = [t.id for t in model.tokenize(self._letters[0x20] + shown)]
                out[i] = ids if end is None else [*ids, end]
            else:
                rest.append(i)
        for i, e in zip(rest, self._tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False),
                        strict=True):
            out[i] = e.ids
        return out

    def _add_ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces; returns where their ids start and how many they are."""
        ids = self._encode_new(pieces)
        sizes = np.fromiter(map(len, ids), np.int32, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        starts = self._used + np.cumsum(sizes, dtype=np.int64) - sizes
        self._ids, self._used = _appended(self._ids, self._used, flat)
        return starts, sizes

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        starts, sizes = self._add_ids([piece.decode() for piece in pieces])
        text_sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        text_starts = self._text_used + np.cumsum(text_sizes) - text_sizes
        self._text, self._text_used = _appended(self._text, self._text_used, np.frombuffer(b"".join(pieces), np.uint8))
        place = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, place, keys)
        self._starts, self._sizes = np.insert(self._starts, place, starts), np.insert(self._sizes, place, sizes)
        self._text_starts = np.insert(self._text_starts, place, text_starts)
        self._text_sizes = np.insert(self._text_sizes, place, text_sizes)

    def _others(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The pieces, in order and without gaps in `data`, that differ from the known piece at their place."""
        same = self._text_sizes[place] == ends - starts
        shift = np.where(same, self._text_starts[place] - starts, -starts)  # a piece of another length meets any bytes
        known = self._text[np.minimum(np.repeat(shift, ends - starts) + np.arange(len(data)), len(self._text) - 1)]
        differ = np.concatenate([[0], np.cumsum(known != data)])
        return np.flatnonzero(~same | (differ[ends] > differ[starts]))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin.

        Text i is the UTF-8 bytes `data[offsets[i]:offsets[i + 1]]`.
        """
        if len(self._keys) > KEPT_PIECES:
            self._reset()
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 0x20) & ~_BLANK[data[1:]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        keys, first, piece = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self._keys, keys), max(len(self._keys) - 1, 0))
        missing = np.flatnonzero(self._keys[place] != keys) if len(self._keys) else np.arange(len(keys))
        text = data.tobytes()
        if len(missing):
            spans = zip(starts[first[missing]].tolist(), ends[first[missing]].tolist(), strict=True)
            self._learn(keys[missing], [text[a:b] for a, b in spans])
            place = np.searchsorted(self._keys, keys)
        place = place[piece]
        found, sizes = self._starts[place], self._sizes[place]
        others = self._others(data, starts, ends, place)
        if len(others):
            found[others], sizes[others] = self._add_ids([text[starts[i]:ends[i]].decode() for i in others])
        last = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        ids = self._ids[np.repeat(found - last[:-1], sizes) + np.arange(last[-1])]
        return ids, last[np.searchsorted(starts, offsets)]


def _appended(store: np.ndarray, used: int, new: np.ndarray) -> tuple[np.ndarray, int]:
    """A store that grows by doubling, with new values after those in use."""
    if used + len(new) > len(store):
        store = np.concatenate([store, np.zeros(used + len(new), store.dtype)])
    store[used:used + len(new)] = new
    return store, used + len(new)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for all tasks that a worker process runs, so pieces are learned once."""
    return PieceEncoder(tokenizer_json)
