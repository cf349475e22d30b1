"""Byte-level BPE with an existing vocabulary: exact merging, encoding of whole texts, decoding."""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

#: How byte-level vocabularies cut a text before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space around which a cut before every single space would differ from ``WORD``.
_WIDE_SPACE = re.compile(r"\s (?:\s|\Z)")
_SPACE_AFTER_SPACE = re.compile(r" (?:\s|\Z)")
_NONE = np.iinfo(np.int32).max
#: Longer words are merged one at a time, with a heap.
_LONG = 64


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes (33-126, 161-172, 174-255) stand for themselves, the others in order for the
    characters from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


@dataclass
class Vocabulary:
    byte_ids: np.ndarray
    pairs: np.ndarray  # sorted, first id << 32 | second id
    rank: np.ndarray
    merged: np.ndarray
    token_bytes: list[bytes]
    special: dict[str, int]
    name: str

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a tokenizer file in the JSON format of the tokenizers library."""
        with open(path, "rb") as file:
            content = file.read()
        spec = json.loads(content)
        ids, letters = spec["model"]["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        token_bytes = [b""] * (max(*ids.values(), *special.values()) + 1)
        value = {letter: byte for byte, letter in enumerate(letters)}
        for token, i in ids.items():
            token_bytes[i] = bytes(value[c] for c in token)
        for token, i in special.items():
            token_bytes[i] = token.encode()
        return cls(np.array([ids[c] for c in letters], dtype=np.int32), pairs[order], order.astype(np.int32),
                   np.array([ids[a + b] for a, b in merges], dtype=np.int32)[order], token_bytes, special,
                   hashlib.sha256(content).hexdigest())

    def find(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of pairs of ids; pairs that never merge have the largest rank."""
        key = first.astype(np.int64) << 32 | second
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = (self.pairs[at] == key) & (second >= 0)
        return np.where(known, self.rank[at], _NONE), self.merged[at]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit numbers.

        The pair of lowest rank merges first, the leftmost of equals.
        """
        out = [b""] * len(words)
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        order = np.argsort(sizes, kind="stable")
        short = order[sizes[order] <= _LONG]
        for i in order[len(short):]:
            out[i] = self._merge_long(words[i]).tobytes()
        for start in range(0, len(short), 4096):
            part = short[start:start + 4096].tolist()
            for i, ids in zip(part, self._merge_table([words[i] for i in part])):
                out[i] = ids
        return out

    def _merge_table(self, words: list[bytes]) -> list[bytes]:
        width = max(map(len, words))
        if not width:
            return [b""] * len(words)
        raw = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8).reshape(-1, width)
        sizes = np.array([len(w) for w in words])
        ids = np.full((len(words), width + 2), -1, dtype=np.int32)
        ids[:, :width] = np.where(np.arange(width) < sizes[:, None], self.byte_ids[raw], -1)
        rank, merged = self.find(ids[:, :-1], ids[:, 1:])
        row, columns = np.arange(len(words)), np.arange(width + 1)
        done = np.full((len(words), width), -1, dtype=np.int32)
        while True:
            at = rank.argmin(axis=1)
            going = rank[np.arange(len(row)), at] != _NONE
            if not going.all():
                done[row[~going]] = ids[~going, :width]
                row, ids, rank, merged, at = row[going], ids[going], rank[going], merged[going], at[going]
            if not len(row):
                break
            line = np.arange(len(row))
            new = merged[line, at]
            moved = columns > at[:, None]
            ids[:, :-1] = np.where(moved, ids[:, 1:], ids[:, :-1])
            ids[line, at] = new
            moved[line, at] = True
            for table in (rank, merged):
                table[:, :-1] = np.where(moved[:, :-1], table[:, 1:], table[:, :-1])
            for k in (np.maximum(at - 1, 0), at):
                rank[line, k], merged[line, k] = self.find(ids[line, k], ids[line, k + 1])
        some = done >= 0
        ends = (4 * np.cumsum(some.sum(axis=1))).tolist()
        flat = done[some].tobytes()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, word: bytes) -> np.ndarray:
        """The same for one word of any length, in time n log n."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank, merged = self.find(np.array(ids[:-1]), np.array(ids[1:]))
        heap = [(r, i, ids[i], ids[i + 1], m) for i, (r, m) in enumerate(zip(rank.tolist(), merged.tolist()))
                if r != _NONE]
        heapq.heapify(heap)
        known: dict[tuple[int, int], tuple[int, int]] = {}
        while heap:
            _, i, first, second, new = heapq.heappop(heap)
            j = after[i]
            if ids[i] != first or j >= n or ids[j] != second:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else n
                if right < n:
                    pair = ids[left], ids[right]
                    if pair not in known:
                        known[pair] = tuple(int(x[0]) for x in self.find(*(np.array([p]) for p in pair)))
                    if known[pair][0] != _NONE:
                        heapq.heappush(heap, (known[pair][0], left, *pair, known[pair][1]))
        return np.array([i for i in ids if i >= 0], dtype=np.int32)

    @cached_property
    def tokens(self) -> pa.Array:
        return pa.array(self.token_bytes, pa.large_binary())

    @cached_property
    def token_sizes(self) -> np.ndarray:
        return np.array([len(token) for token in self.token_bytes])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no valid UTF-8 become replacement characters."""
        return self.decode_all([ids])[0]

    def decode_all(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each of several texts' ids."""
        bounds = np.cumsum([0, *map(len, ids)])
        return [text.decode("utf-8", "replace") for text in joined(self.tokens.take(np.concatenate(ids)), bounds)]


def joined(parts: pa.Array, bounds: np.ndarray) -> list[bytes]:
    """``parts[bounds[i]:bounds[i + 1]]`` put together, for every i."""
    return pc.binary_join(pa.LargeListArray.from_arrays(bounds, parts), pa.scalar(b"", parts.type)).to_pylist()


class Encoder:
    """Encodes texts by their distinct words.

    A text is cut before every single space, which never changes its ids.  Each distinct piece of
    the texts given together is encoded once: by ``lexicon``, if given, which knows words that follow
    a space, and otherwise by merging.  Short pieces are merged together, as one text.
    """

    def __init__(self, vocabulary: Vocabulary,
                 lexicon: Callable[[list[bytes]], list[bytes | None]] | None = None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") \
            if vocabulary.special else None

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Ids of each text.  The texts of special tokens inside a text become those tokens."""
        odd: dict[int, str] = {}
        plain: list[str] = []
        for i, text in enumerate(texts):
            if self._is_odd(text):
                odd[i] = text
                text = ""
            plain.append(text)
        if not plain:
            return []
        cut = pc.split_pattern(pa.array(plain, pa.large_string()), " ")
        pieces = cut.flatten().dictionary_encode()
        first = self._encode_pieces([text.partition(" ")[0] for text in plain], "")
        later = self._encode_pieces(pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), " ")
        bounds = cut.offsets.to_numpy()
        at = pieces.indices.to_numpy() + len(first)
        at[bounds[:-1]] = np.arange(len(first))
        out = [np.frombuffer(ids, np.int32) for ids in joined(pa.array(first + later, pa.large_binary()).take(at), bounds)]
        for i, text in odd.items():
            out[i] = self._encode_odd(text)
        return out

    def _is_odd(self, text: str) -> bool:
        return _WIDE_SPACE.search(text) is not None or (self.special is not None and
                                                        self.special.search(text) is not None)

    def _encode_odd(self, text: str) -> np.ndarray:
        ids = [np.zeros(0, np.int32)]
        for part in self.special.split(text) if self.special else [text]:
            if part in self.vocabulary.special:
                ids.append(np.array([self.vocabulary.special[part]], dtype=np.int32))
            elif part:
                words = WORD.findall(part)
                distinct = list(dict.fromkeys(words))
                found = dict(zip(distinct, self.vocabulary.merge([w.encode() for w in distinct])))
                ids.append(np.frombuffer(b"".join(map(found.__getitem__, words)), np.int32))
        return np.concatenate(ids)

    def _encode_pieces(self, pieces: list[str], before: str) -> list[bytes]:
        """The ids of each piece after ``before``, a space or nothing."""
        found = self.lexicon([p.encode() for p in pieces]) if self.lexicon and before else [None] * len(pieces)
        rest = [i for i, ids in enumerate(found) if ids is None]
        if before:
            plain = [i for i in rest if 0 < len(p := pieces[i]) <= _LONG and p == p.strip()]
            for i, ids in zip(plain, self._merge_together([pieces[i] for i in plain])):
                found[i] = ids
            rest = [i for i in rest if found[i] is None]
        words = [[before + p] if p.isalpha() else WORD.findall(before + p) for p in map(pieces.__getitem__, rest)]
        distinct = list(set(chain.from_iterable(words)))
        merged = dict(zip(distinct, self.vocabulary.merge([w.encode() for w in distinct])))
        for i, cut in zip(rest, words):
            found[i] = b"".join(map(merged.__getitem__, cut))
        return found

    def _merge_together(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces after a space each; none may start or end with white space, so no token spans two."""
        if not pieces:
            return []
        ids, bounds = _encode_after_spaces(self.vocabulary, pieces)
        flat, bounds = ids.tobytes(), (4 * bounds).tolist()
        return [flat[a:b] for a, b in zip(bounds, bounds[1:])]


_library_encoders: dict[str, tiktoken.Encoding] = {}


def _library_encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """The tiktoken library set up for a vocabulary, once per process.

    It merges by the rank of the merged token, so it gives the vocabulary's own ids.
    """
    if vocabulary.name not in _library_encoders:
        special = set(vocabulary.special.values())
        ranks = {token: i for i, token in enumerate(vocabulary.token_bytes) if token and i not in special}
        _library_encoders[vocabulary.name] = tiktoken.Encoding(
            vocabulary.name, pat_str=WORD.pattern, mergeable_ranks=ranks, special_tokens=vocabulary.special)
    return _library_encoders[vocabulary.name]


def _encode_after_spaces(vocabulary: Vocabulary, pieces: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces after a space each, and where those of each piece begin, then the end.

    Pieces hold no space and do not start with white space, so no token spans two.
    """
    text = " " + " ".join(pieces)
    ids = _library_encoder(vocabulary).encode_to_numpy(text, disallowed_special=())
    starts = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == ord(" "))
    begins = np.searchsorted(np.cumsum(vocabulary.token_sizes[ids]), starts, side="right")
    return ids.astype(np.int32), np.append(begins, len(ids))


def encode_texts(vocabulary: Vocabulary, texts: Iterable[str]) -> list[np.ndarray]:
    """Ids of each text by the tiktoken library, which encodes each distinct word after a space once.

    Texts with special tokens, or with white space after a space, are encoded whole.
    """
    whole, rest = [], []
    for text in texts:
        cut = len(text) if _SPACE_AFTER_SPACE.search(text) or any(s in text for s in vocabulary.special) else text.find(" ")
        whole.append(text if cut < 0 else text[:cut])
        rest.append("" if cut < 0 else text[cut:])
    if not whole:
        return []
    encoding = _library_encoder(vocabulary)
    first = [encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32) for text in whole]
    pieces = pc.list_slice(pc.split_pattern(pa.array(rest, pa.large_string()), " "), 1)
    words = pieces.flatten().dictionary_encode()
    ids, bounds = _encode_after_spaces(vocabulary, words.dictionary.to_numpy(zero_copy_only=False))
    found = pa.LargeListArray.from_arrays(bounds, ids).take(words.indices)
    later, ends = found.flatten().to_numpy(), found.offsets.to_numpy()[pieces.offsets.to_numpy()]
    return [np.concatenate([start, later[a:b]]) for start, a, b in zip(first, ends, ends[1:])]
