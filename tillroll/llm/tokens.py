"""Token ids of whole texts, one dictionary lookup per word.

Byte-level and word-end merge vocabularies never merge across a single
space that stands between two other characters, so the ids of a text are
the ids of its space-separated words in a row. Natural text repeats its
words, and a Python worker keeps the ids of words it has met. Arrow splits a
slice of texts, numbers its distinct words and puts their ids in a row.
"""

from __future__ import annotations

import functools
import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are encoded in slices of about so many characters, which bounds the words held at once.
SLICE_CHARS = 2_000_000

#: A word of Latin letters, perhaps after a space. İ is missing as its lower case is a letter and a dot.
_LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
#: Such a word and the punctuation marks that end it.
_MARKED = re.compile(f"({_LETTERS.pattern})([!-/:-@[-`{{-~]+)")
#: Words with one or two line feeds between them.
_LINES = re.compile(r" ?\S+(?:\n\n?\S+)+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Cut a list of texts into runs of about ``chars`` characters; a longer text stands alone."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


class WordMemory:
    """What has been worked out for words, in about twice ``most_bytes`` at most.

    ``recent`` holds the words met lately. When they have filled ``most_bytes``, they
    become the older generation and replace the last one; words that occur
    again move back from it.
    """

    def __init__(self, most_bytes: int = 128 << 20):
        self.recent: dict = {}
        self._most, self._held, self._older = most_bytes, 0, {}

    def make_room(self) -> None:
        """Forget the older generation if the present one is full."""
        if self._held > self._most:
            self._older, self.recent, self._held = self.recent, {}, 0

    def unknown(self, words: set[str]) -> set[str]:
        """The words for which nothing is remembered."""
        new = words.difference(self.recent)
        known = {word: self._older[word] for word in new if word in self._older}
        self.keep(known)
        return new.difference(known)

    def keep(self, found: dict) -> None:
        self.recent.update(found)
        # An entry of a dictionary takes about 100 bytes beside its key and value.
        self._held += sum(map(sys.getsizeof, found)) + sum(map(sys.getsizeof, found.values())) + 100 * len(found)


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file to ids packed as little-endian unsigned 32-bit.

    Strings of special tokens inside a text count as ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._merges = Tokenizer(self._tokenizer.model)
        self._known = WordMemory()
        self._line_feed = self._pack(".\n.")[4:-4]
        # How the vocabulary writes a space and the letters of plain words.
        self._written = {code: self._write(chr(code)) for code in range(0x250) if _LETTERS.fullmatch(" " + chr(code))}
        self._written[ord(" ")] = self._write(" ")

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Yield the packed ids of each text, in order; an empty text has none."""
        for run in slices(texts, 2 * SLICE_CHARS):  # of which only the distinct words become Python strings
            heads = [text.partition(" ")[0] for text in run]
            # Each text after its first word; the first of its parts is the empty one before the space.
            parts = pc.split_pattern(pa.array([t[len(h):] for t, h in zip(run, heads)], pa.large_string()), " ")
            starts, coded = parts.offsets.to_numpy(), parts.values.dictionary_encode()
            words = [" " + w for w in coded.dictionary.to_numpy(zero_copy_only=False)]
            self._known.make_room()
            self._learn(set(words))
            ids = pa.array([*map(self._known.recent.__getitem__, words)], pa.large_binary())
            loose = ids.is_null().to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]
            loose[starts[:-1]] = False
            loose = np.add.reduceat(loose, starts[:-1], dtype=np.int64)
            packed = ids.take(coded.indices)
            cuts = np.frombuffer(packed.buffers()[1], np.int64)[starts].tolist()
            content = memoryview(packed.buffers()[2] or b"")
            for text, head, apart, start, end in zip(run, heads, loose.tolist(), cuts, cuts[1:]):
                # If some space touches other white space, the text is encoded as a whole.
                yield self._pack(text) if apart else self._pack(head) + content[start:end]

    def forget(self) -> None:
        """Give back the memory of all words met so far; later texts are encoded as before."""
        self._known = WordMemory()
        pa.default_memory_pool().release_unused()

    def _write(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words, each with the space before it unless it begins a line.

        A word that is empty or has other white space at an end gets None.
        """
        known = self._known
        new = known.unknown(words)
        # Up to two line feeds between words, and the marks after a word's letters, never join what is around them.
        lines = [w for w in new if "\n" in w and _LINES.fullmatch(w)]
        new.difference_update(lines)
        new |= known.unknown(set("\n".join(lines).split("\n")))
        # Where the letters end; a dictionary of tuples would keep the garbage collector busy.
        marked = {w: found.end(1) for w in new if (found := _MARKED.fullmatch(w))}
        new.difference_update(marked)
        new |= known.unknown({w[:end] for w, end in marked.items()} | {w[end:] for w, end in marked.items()})
        letters = [w for w in new if _LETTERS.fullmatch(w)]
        new.difference_update(letters)
        loose = {w for w in new if w[:1] == " " and (not w[1:2].strip() or w[-1].isspace())}
        others = list(new - loose)
        known.keep(dict.fromkeys(loose))
        known.keep(dict(zip(others, self._pack_words(self._tokenizer, others))))
        written = "\n".join(letters).translate(self._written).split("\n")
        known.keep(dict(zip(letters, self._pack_words(self._merges, written))))
        ids = known.recent
        known.keep({w: ids[w[:end]] + ids[w[end:]] for w, end in marked.items()})
        known.keep({w: self._line_feed.join([ids[part] for part in w.split("\n")]) for w in lines})

    @staticmethod
    def _pack_words(tokenizer, words: list[str]) -> Iterator[bytes]:
        """Yield the packed ids of each word."""
        for i in range(0, len(words), 1000):
            part = words[i:i + 1000]
            encoded = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            packed = np.array(encoded.ids, "<u4").tobytes()
            owner = np.array(encoded.word_ids, np.int64)
            cuts = (np.searchsorted(owner, np.arange(len(part) + 1)) * 4).tolist()
            for start, end in zip(cuts, cuts[1:]):
                yield packed[start:end]

    def _pack(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, shared by the tasks that a Python worker runs one after another."""
    return WordEncoder(path)
