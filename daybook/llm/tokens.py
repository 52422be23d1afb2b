"""Encode whole texts with a public tokenizer, looking repeated words up."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 2_000_000
CACHED_IDS = 12_000_000
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f" ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+")
MARKS = ".,;:!?"
END, NOTHING = 0, 1
SLICE_BYTES = 6_000_000


class WordEncoder:
    """Encodes texts word by word with a ``tokenizers`` file, remembering each word's ids.

    The tokenizers cut texts into words before they merge anything, and a single space after
    another character always starts a new word. So words can be encoded once and
    put together again, with the ids that the whole text would get. The name of a special token in a text becomes that token, as the library does by default.
    """

    def __init__(self, file: str, end_id: int, spaced: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(file)
        self._end_id, self._space = end_id, " " if spaced else ""
        self._clear()

    def _clear(self) -> None:
        # The first two places hold the end id and no id at all.
        self._words = pa.array([None, None], pa.large_string())
        self._ids = np.array([self._end_id], dtype=np.int32)
        self._start, self._size = np.array([0, 1]), np.array([1, 0])

    def _encode_new(self, words: list[str], letters: bool) -> tuple[list[int], list[int]]:
        """The ids of words, and to which word each belongs. Words of letters alone are read as one text, which is faster."""
        if letters:
            part = self._tokenizer.encode(self._space + " ".join(words), add_special_tokens=False)
            if part.word_ids[-1] == len(words) - 1:
                return part.ids, part.word_ids
        words = [w[1:] if w[:1] == " " else self._space + w for w in words]
        part = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return part.ids, part.word_ids

    def _add(self, keys: pa.Array, letters: bool) -> np.ndarray:
        """Append the ids of new words and return the words' places."""
        words, ids, sizes = keys.to_pylist(), [self._ids], [np.zeros(0, dtype=np.int64)]
        for at in range(0, len(words), 100):
            part = words[at : at + 100]
            found, owner = self._encode_new(part, letters)
            ids.append(np.array(found, dtype=np.int32))
            sizes.append(np.bincount(np.array(owner, dtype=np.int64), minlength=len(part)))
        size = np.concatenate(sizes)
        start = len(self._ids) + np.cumsum(size) - size
        places = len(self._size) + np.arange(len(size))
        self._words = pa.concat_arrays([self._words, keys])
        self._ids = np.concatenate(ids)
        self._start, self._size = np.concatenate([self._start, start]), np.concatenate([self._size, size])
        return places

    def _codes(self, keys: pa.Array) -> np.ndarray:
        """The places of distinct keys, after encoding those that are new."""
        known = pc.index_in(keys, value_set=self._words)
        code, new = known.fill_null(0).to_numpy().astype(np.int64), known.is_null()
        plain = pc.utf8_is_alpha(keys)
        for mask, letters in ((pc.and_(new, plain), True), (pc.and_not(new, plain), False)):
            code[mask.to_numpy(zero_copy_only=False)] = self._add(keys.filter(mask), letters)
        return code

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Distinct keys, each piece's place among them, and where each text's pieces end.

        Words are looked up bare. Where spaces belong to words, a leading space marks a piece to encode as it
        stands: a text's first word, and every piece of a text with several spaces in a row.
        """
        lists = pc.split_pattern(texts, " ")
        single = np.ones(len(texts), dtype=bool)
        if self._space:
            spread = pc.match_substring(texts, "  ")
            single = ~spread.to_numpy(zero_copy_only=False)
            if not single.all():
                cut = pa.array([[" " + piece for piece in PIECES.findall(text)] for text in texts.filter(spread).to_pylist()], lists.type)
                order = np.where(single, np.cumsum(single), single.sum() + np.cumsum(~single)) - 1
                lists = pa.concat_arrays([lists.filter(pa.array(single)), cut]).take(pa.array(order))
        ends = np.cumsum(pc.list_value_length(lists).to_numpy().astype(np.int64))
        pieces = lists.flatten()
        coded = pieces.dictionary_encode()
        keys, place = coded.dictionary, coded.indices.to_numpy()
        if self._space:
            first = np.concatenate([[0], ends[:-1]])[single]
            blank = pa.scalar(" ", keys.type)
            marked = pc.binary_join_element_wise(pa.scalar("", keys.type), pieces.take(pa.array(first)), blank)
            place = place.copy()
            place[first] = len(keys) + np.arange(len(first))
            coded = pa.concat_arrays([keys, marked]).dictionary_encode()
            keys, place = coded.dictionary, coded.indices.to_numpy()[place]
        return keys, place, ends

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, each with the end id, and each text's number of ids."""
        if not len(texts):
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        if len(self._words) > CACHED_WORDS or len(self._ids) > CACHED_IDS:
            self._clear()
        texts = texts.cast(pa.large_string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        keys, place, ends = self._pieces(texts.fill_null(""))
        # A word and the marks that close it are looked up apart: "end." is "end" and ".".
        stems = pc.ascii_rtrim(keys, MARKS)
        cut = pc.and_(pc.not_equal(stems, keys), pc.match_substring_regex(stems, "[0-9A-Za-zÀ-ÖØ-öø-ÿ]$"))
        closed = cut.to_numpy(zero_copy_only=False)
        marks = pc.replace_substring_regex(keys.filter(cut), f"^(?s:.*)[^{MARKS}]", " ").dictionary_encode()
        stems = pc.if_else(cut, stems, keys).dictionary_encode()
        both = pa.concat_arrays([stems.dictionary, marks.dictionary]).dictionary_encode()
        code = self._codes(both.dictionary)[both.indices.to_numpy()]
        pair = np.full((len(keys) + 1, 2), NOTHING)
        pair[:-1, 0] = code[stems.indices.to_numpy()]
        pair[:-1, 1][closed] = code[len(stems.dictionary) + marks.indices.to_numpy()]
        pair[-1, 0] = END
        sizes = self._size[pair]
        size = sizes.sum(axis=1)
        ids = _stretches(self._ids, self._start[pair.reshape(-1)], sizes.reshape(-1))
        codes = np.insert(place, ends, len(keys))
        last = np.cumsum(size[codes])
        return _stretches(ids, (np.cumsum(size) - size)[codes], size[codes]), np.diff(last[ends + np.arange(len(ends))], prepend=0)


def _stretches(ids: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Stretches of ``ids`` one after the other."""
    end = np.cumsum(size)
    return ids[np.repeat(start - end + size, size) + np.arange(end[-1])]


@lru_cache(maxsize=2)
def encoder(file: str, end_id: int, spaced: bool) -> WordEncoder:
    """The process's encoder for a file; a bare file name is looked up in ``TOKENIZER_DIR``."""
    return WordEncoder(os.path.join(os.environ.get("TOKENIZER_DIR", ""), file), end_id, spaced)


def slices(texts: pa.ChunkedArray) -> Iterator[pa.Array]:
    """Cut texts into stretches of bounded length, each with at least one text."""
    for chunk in texts.chunks:
        held = np.cumsum(pc.binary_length(chunk).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(chunk):
            before = held[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(held, before + SLICE_BYTES, side="right")))
            yield chunk.slice(start, end - start)
            start = end
