"""Token ids of whole texts, fast.

A byte-level BPE tokenizer first cuts a text into words and then encodes each word by
itself. Corpora repeat their words, so each distinct word is encoded once per Python worker
and looked up afterwards. New words are encoded together, which costs half as much as one call for
each. Texts that cannot be cut at single spaces go to the library whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A space before more white space, or at the end, belongs to a run that is one word.
_LOOSE_SPACE = re.compile(r" (?:\s|$)")
#: A cached word takes about 250 bytes of a worker.
_CACHED_WORDS = 150_000
_WORDS_AT_ONCE = 1000
#: How byte-level vocabularies write a space.
_SPACE = "\u0120"
#: They write each byte as one character: printable ones as themselves, the others, in order,
#: from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - _PRINTABLE))}
#: A space and Latin letters, which no byte-level tokenizer cuts, then at most one closing mark.
_PLAIN = re.compile(r"( [A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([.,;:!?]?)")


class TextEncoder:
    """Encodes texts with a tokenizer file, without special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        wide = self._tokenizer.get_vocab_size() > 1 << 16
        #: The smallest unsigned type that holds every id, little-endian.
        self.dtype = np.dtype("<u4" if wide else "<u2")
        spec = self._tokenizer.pre_tokenizer
        self._by_word = (type(spec).__name__ == "ByteLevel" and spec.use_regex
                         and self._tokenizer.normalizer is None
                         and not any(" " in x for x in self._added))
        vocabulary = self._tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._opens_word[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
        self._vocabulary, self._model = vocabulary, self._tokenizer.model
        self._words: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, self.dtype).tobytes()
                for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _spaced(self, words: list[str]) -> list[bytes]:
        """The ids of words that each begin with a space and hold no other."""
        encoded = []
        for a in range(0, len(words), _WORDS_AT_ONCE):
            some = words[a:a + _WORDS_AT_ONCE]
            joined = self._tokenizer.encode_batch_fast(["".join(some)], add_special_tokens=False)
            ids = np.array(joined[0].ids, self.dtype)
            starts = np.flatnonzero(self._opens_word[ids])
            if len(starts) != len(some):  # the vocabulary writes spaces in another way
                encoded += self._whole(some)
                continue
            data, cuts = ids.tobytes(), (np.append(starts, len(ids)) * ids.itemsize).tolist()
            encoded += [data[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        return encoded

    def _later(self, words: list[str]) -> list[bytes]:
        """The ids of words that each begin with a space and hold no other. Plain words go
        straight to the tokenizer's model, which takes half the time."""
        ids, ends, others = [], [], []
        for word in words:
            if plain := _PLAIN.fullmatch(word):
                stem, mark = plain.groups()
                name = (_SPACE + stem[1:] if stem.isascii()
                        else stem.encode().decode("latin-1").translate(_BYTE_NAMES))
                ids += [token.id for token in self._model.tokenize(name)]
                if mark:
                    ids.append(self._vocabulary[mark])
            else:
                others.append(word)
            ends.append(len(ids))
        data, size = np.array(ids, self.dtype).tobytes(), self.dtype.itemsize
        other = iter(self._spaced(others))
        return [data[i * size:j * size] if i < j else next(other)
                for i, j in zip([0, *ends], ends)]

    def _learn(self, words: list[str], encode: Callable[[list[str]], list[bytes]]) -> None:
        new = [x for x in dict.fromkeys(words) if x not in self._words]
        self._words.update(zip(new, encode(new), strict=True))

    def _word_by_word(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of texts that can be cut at their spaces. Only distinct words become Python
        objects; Arrow cuts the texts and puts the ids together."""
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        bounds, words = words.offsets.to_numpy(), words.values
        opens_text = np.zeros(len(words), dtype=bool)
        opens_text[bounds[:-1]] = True
        first = words.filter(pa.array(opens_text)).to_numpy(zero_copy_only=False).tolist()
        later = words.filter(pa.array(~opens_text)).dictionary_encode()
        spaced = [" " + x for x in later.dictionary.to_numpy(zero_copy_only=False).tolist()]
        if len(self._words) > _CACHED_WORDS:
            self._words.clear()
        self._learn(first, self._whole)
        self._learn(spaced, self._later)
        ids = pa.array([self._words[x] for x in spaced], pa.large_binary()).take(later.indices)
        _, ends, data = ids.buffers()
        data = memoryview(data or b"")
        # Text i has bounds[i] words before it, i of which open a text.
        ends = np.frombuffer(ends, np.int64)[bounds - np.arange(len(bounds))].tolist()
        for word, start, end in zip(first, ends[:-1], ends[1:], strict=True):
            yield self._words[word] + data[start:end]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as the bytes of a ``dtype`` array. A null has none."""
        texts = [text or "" for text in texts]
        cut = [self._by_word and not _LOOSE_SPACE.search(text)
               and not any(x in text for x in self._added) for text in texts]
        by_word = [text for text, is_cut in zip(texts, cut, strict=True) if is_cut]
        encoded = self._word_by_word(by_word) if by_word else iter(())
        return [next(encoded) if is_cut else self._whole([text])[0]
                for text, is_cut in zip(texts, cut, strict=True)]


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker and tokenizer file."""
    return TextEncoder(path)


def in_groups(texts: list[str | None], limit: int = 2 << 20) -> list[range]:
    """Ranges of texts of at most about ``limit`` characters, so that few ids are held at once."""
    groups, start, size = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            groups.append(range(start, i + 1))
            start, size = i + 1, 0
    return [*groups, range(start, len(texts))] if start < len(texts) else groups
