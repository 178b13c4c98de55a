"""Token ids of whole texts by a public tokenizer file, with each distinct word encoded once per worker."""

from __future__ import annotations

import functools
import re
import string
from itertools import compress, islice
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A single space between two visible characters: no token spans it, so the text can be cut before it.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Where more than single spaces and line feeds part the words of a text, not every space is a place to cut.
ODD_SPACE = (
    r"[\t\v\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    r"|[ \n][ \n]|^\x00?[ \n]|[ \n]$"
)
#: Behind letters, these are tokens of their own.
MARKS = string.punctuation.replace("'", "")
#: Byte-level models read bytes as letters: those that Latin-1 can't show as the letters from 256 on.
HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = np.arange(256, dtype="<u2")
BYTE_LETTERS[HIDDEN] = 256 + np.arange(len(HIDDEN))
BYTE_LETTERS[ord(" ")] = ord(" ")
#: Words remembered by a worker, about 60 MB, those of them kept for the next task, and the longest word worth remembering.
REMEMBERED, KEPT, LONGEST = 250_000, 100_000, 64


class Encoder:
    """Encodes texts word by word.

    Right for tokenizers that split before the space ahead of a word, as
    byte-level and word-end encodings do.  Texts that hold the string of a
    special token, which then counts as that token, are encoded whole.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {"\0": b""}
        self.again: set[str] = set()  # those that came in a later call, too
        #: Strings that word by word would be read wrongly; here a null marks the beginning of a text, and a \\1 parts words.
        self.whole = ["\0", "\1", *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self._steady_letter = functools.lru_cache(10_000)(self._steady)
        #: What the space before a word becomes in the model's input; nothing if the tokenizer drops it.
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]

    def _learn(self, words: list[str]) -> None:
        """Encode words as they stand in a text: after a space, after a line feed, or first if marked with a null."""
        ends, heads, tails, plain, others = [], [], [], [], []
        for w in words:
            if w.isalpha():
                plain.append(w)
                continue
            core = w.rstrip(MARKS)
            if core != w and core[-1:].isalpha() and (core.isascii() or self._steady_letter(core[-1])):
                ends.append(w)
                heads.append(core)
                tails.append(f"\0{w[len(core):]}")
            elif w[:1] == "\n" and w != "\n":
                ends.append(w)
                heads.append("\0\n")
                tails.append(f"\0{w[1:]}")
            else:
                (plain if w[:1] == "\0" and w[1:].isalpha() else others).append(w)
        if ends:
            self._learn(list({*heads, *tails}.difference(self.known)))
            self.known.update(zip(ends, map(add, map(self.known.__getitem__, heads), map(self.known.__getitem__, tails))))
            # Of these, some can be parts of the words just split.
            plain = [w for w in plain if w not in self.known]
        # Letters alone are one unit to the model, which is far faster to ask directly.
        units = self._units(plain)
        if not all(map(str.isalpha, units)) or len(units) != len(plain):
            steady = [self._steady(w[w[:1] == "\0" :]) for w in plain]
            others += [w for w, s in zip(plain, steady) if not s]
            plain = [w for w, s in zip(plain, steady) if s]
            units = self._units(plain)
        if plain:
            if not all(map(str.isascii, units)):
                units = BYTE_LETTERS[np.frombuffer(" ".join(units).encode(), np.uint8)].tobytes().decode("utf-16-le").split(" ")
            ids, cuts, tokenize = [], [0], self.model.tokenize
            for w, unit in zip(plain, units):
                ids += [t.id for t in tokenize(unit if w[0] == "\0" else self.space + unit)]
                cuts.append(len(ids))
            self._remember(plain, ids, np.array(cuts))
        if others:
            inputs = [w[1:] if w[:1] == "\0" else w if w == "\n" else f" {w}" for w in others]
            found = self.tokenizer.encode(inputs, is_pretokenized=True, add_special_tokens=False)
            self._remember(others, found.ids, np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(others) + 1)))

    def _units(self, words: list[str]) -> list[str]:
        """The words as normalized, without the mark of a first one."""
        text = " ".join(words).replace("\0", "")
        return (self.normalizer.normalize_str(text) if self.normalizer else text).split(" ") if words else []

    def _steady(self, word: str) -> bool:
        """Whether normalizing leaves a word of letters one."""
        return not self.normalizer or self.normalizer.normalize_str(word).isalpha()

    def _remember(self, words: list[str], ids: list[int], cuts: np.ndarray) -> None:
        data = np.array(ids, self.dtype).tobytes()
        cuts = (cuts * self.dtype.itemsize).tolist()
        self.known.update(zip(words, map(data.__getitem__, map(slice, cuts, cuts[1:]))))

    def encode(self, texts: list[str | None], end_id: int) -> list[bytes]:
        """The ids of each text and then ``end_id``, as little-endian bytes of ``dtype``."""
        if len(self.known) > REMEMBERED:
            self.forget()
        whole, parted = {}, []
        for i, text in enumerate(texts):
            if text and any(map(text.__contains__, self.whole)):
                whole[i], text = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes(), None
            parted.append(f"\0{text or ''}")
        column = pa.array(parted, pa.large_string())
        for i, odd in enumerate(pc.match_substring_regex(column, ODD_SPACE).to_pylist()):
            text = parted[i]
            parted[i] = CUT.sub("\1", text) if odd else text.replace("\n", "\1\n").replace(" ", "\1")
        split = pc.split_pattern(pa.array(parted, pa.large_string()), "\1")
        coded = split.values.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, words))
        self.again.update(compress(words, found))
        if new := [i for i, ids in enumerate(found) if ids is None]:
            self._learn([words[i] for i in new])
            for i in new:
                found[i] = self.known[words[i]]
                if len(words[i]) > LONGEST:
                    del self.known[words[i]]
        # Arrow puts the ids of all words on end.
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        cuts = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
        data, end = memoryview(ids.buffers()[2] or b""), np.array([end_id], self.dtype).tobytes()
        return [whole.get(i, b"") + data[a:b] + end for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]

    def forget(self) -> None:
        """Free the memory of most words; some that came again stay, as they are likely to come once more."""
        self.known = {"\0": b""} | {w: self.known[w] for w in islice(self.again, KEPT)}
        self.again = set()


@functools.cache
def encoder(spec: str) -> Encoder:
    """The worker's encoder for the contents of a tokenizer file."""
    return Encoder(spec)


def encode(texts: pa.Array, spec: str, end_id: int) -> tuple[list[bytes], np.dtype]:
    found = encoder(spec)
    return found.encode(texts.to_pylist(), end_id), found.dtype


def forget_words(spec: str) -> None:
    """Free the memory of most words that the worker has met, at the end of a task."""
    encoder(spec).forget()
