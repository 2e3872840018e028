"""Token ids of many texts with a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
import re
import unicodedata
from itertools import chain, repeat

import numpy as np

from pitchlab.llm.words import word_batches

_PROBES = ("abc", "thanks", "étude", "naïve", "straße", "señor", "çà", "zzxqj")
_ENDINGS = (",", ".", "###", "$$$,", "%%%.", "!?", ")", "&&&", "***")
_PLAIN = re.compile(r"([^\W\d_İɐ-\U0010ffff]+)([!-&(-/:-@\[-`{-~]*)")
_MAX_CACHED_WORDS = 1_500_000


def vocabulary_path(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, the others follow from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes texts to token ids, exactly as the tokenizer does on whole texts.

    Where the tokenizer never joins characters across white space (found out
    by trying), each distinct word is encoded once and looked up afterwards,
    which is several times faster than encoding every text. Latin words, with or
    without punctuation after them, go straight to the tokenizer's model if
    that gives the same ids on a few known words.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._model = self.tokenizer.model
        self._letters = _byte_letters()
        self.by_word = self._whole(" a b\nc") == [i for w in "abc" for i in self._whole(w)]
        self.plain = self.by_word and all(
            self._from_model(w) + self._from_model(e) == self._whole(w + e)
            for w in _PROBES for e in ("", *_ENDINGS))
        self._forget()

    def _forget(self) -> None:
        self._place: dict[int, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._used = 0
        self._span = np.zeros((1 << 14, 2), dtype=np.int64)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _from_model(self, word: str) -> list[int]:
        shown = word if word.isascii() else "".join(
            map(self._letters.__getitem__, word.encode()))
        return [t.id for t in self._model.tokenize(shown)] if word else []

    def _encode_words(self, found: list[bytes]) -> list[list[int]]:
        ids: list[list[int] | None] = [None] * len(found)
        rest = []
        endings: dict[str, list[int]] = {"": []}
        for i, raw in enumerate(found):
            word = raw.decode()
            plain = _PLAIN.fullmatch(word) if self.plain else None
            # Superscript digits pass for word characters in a pattern but are no letters.
            if plain and plain[1].isalpha() and (word.isascii() or unicodedata.is_normalized("NFC", word)):
                letters, ending = plain.groups()
                if ending not in endings:
                    endings[ending] = self._from_model(ending)
                ids[i] = self._from_model(letters.lower()) + endings[ending]
            else:
                rest.append(i)
        if rest:
            done = self.tokenizer.encode_batch_fast(
                [found[i].decode() for i in rest], add_special_tokens=False)
            for i, e in zip(rest, done):
                ids[i] = e.ids
        return ids

    def _learn(self, hashes: np.ndarray, found: list[bytes]) -> None:
        ids = self._encode_words(found)
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        k, used = len(self._place), self._used + int(sizes.sum())
        while used > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while k + len(ids) > len(self._span):
            self._span = np.concatenate([self._span, np.zeros_like(self._span)])
        self._ids[self._used:used] = np.fromiter(chain.from_iterable(ids), dtype=np.uint32)
        self._span[k:k + len(ids), 0] = self._used + np.cumsum(sizes) - sizes
        self._span[k:k + len(ids), 1] = sizes
        self._used = used
        self._place.update(zip(hashes.tolist(), range(k, k + len(ids))))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids (uint32) of each UTF-8 text."""
        if not self.by_word:
            done = self.tokenizer.encode_batch_fast(
                [t.decode() for t in texts], add_special_tokens=False)
            return [np.array(e.ids, dtype=np.uint32) for e in done]
        out: list[np.ndarray] = []
        for _, _, words in word_batches(texts, lower=False):
            hashes, at, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
            if len(self._place) > _MAX_CACHED_WORDS:
                self._forget()
            keys = hashes.tolist()
            place = np.fromiter(map(self._place.get, keys, repeat(-1)), dtype=np.int64,
                                count=len(keys))
            new = np.flatnonzero(place < 0)
            if len(new):
                known = len(self._place)
                data = words.data.tobytes()
                starts, ends = words.starts[at[new]].tolist(), words.ends[at[new]].tolist()
                self._learn(hashes[new], [data[a:b] for a, b in zip(starts, ends)])
                place[new] = np.arange(known, known + len(new))
            spans = self._span[place[back]]
            begin, size = spans[:, 0], spans[:, 1]
            upto = np.concatenate([[0], np.cumsum(size)])
            ids = self._ids[np.repeat(begin - upto[:-1], size) + np.arange(upto[-1])]
            cuts = upto[words.first]
            out.extend(ids[a:b] for a, b in zip(cuts[:-1], cuts[1:]))
        return out
