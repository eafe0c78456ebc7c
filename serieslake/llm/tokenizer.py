"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

A vocabulary with word ends never forms a token across white space, so equal
words have equal ids wherever they stand. Each Python worker remembers the ids
of the words it has met and hands only new ones to the library.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa

from serieslake.llm.textbytes import release_memory

IDS = np.dtype("<u4")
#: How byte-level vocabularies show bytes: printable Latin-1 characters as themselves, the rest from U+0100 on.
#: The space stays, to part the pieces.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SHOWN_BYTES = np.arange(256, dtype="<u2")
_SHOWN_BYTES[np.setdiff1d(_SHOWN_BYTES, _PRINTED)] = np.arange(256, 512 - len(_PRINTED))
_SHOWN_BYTES[32] = 32
#: A comma or full stop at a word's end after anything but a letter or digit of Latin-1.
_RUN_OF_MARKS = re.compile(
    rb"[.,](?:(?<=[^a-z0-9\x80-\xbf\s][.,])|(?<=[^\xc3][\x80-\xbf][.,])|(?<=\xc3[\x97\xb7][.,]))\s"
)
_loaded: dict[str, TextEncoder] = {}


class TextEncoder:
    """Encodes texts as the library does with ``add_special_tokens=False``."""

    def __init__(self, definition: str, remembered: int = 200_000):
        import regex
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(definition)
        self.remembered = remembered
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        spec = json.loads(definition)
        self.by_word = spec["model"].get("end_of_word_suffix") == "</w>"
        if self.by_word:
            vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
            self.ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_piece[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
            self.piece = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
            # the same model, for text that is already normalised and cut into pieces
            self.merger = Tokenizer(self.tokenizer.model)
            self.merger.pre_tokenizer = WhitespaceSplit()

    def _library(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, IDS).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, pieces: list[str]) -> list[bytes]:
        """The ids of normalised pieces: merged many at a time and cut again where pieces end."""
        found: list[bytes] = []
        for k in range(0, len(pieces), 4096):
            part = pieces[k : k + 4096]
            shown = " ".join(part)
            if not (shown.isascii() and shown.isprintable()):
                shown = _SHOWN_BYTES[np.frombuffer(shown.encode(), np.uint8)].tobytes().decode("utf-16-le")
            ids = np.array(self.merger.encode_batch_fast([shown], add_special_tokens=False)[0].ids, IDS)
            ends = ((np.flatnonzero(self.ends_piece[ids]) + 1) * IDS.itemsize).tolist()
            if len(ends) != len(part):
                raise ValueError("the vocabulary has pieces without an end")
            data = ids.tobytes()
            found += [data[a:b] for a, b in zip([0, *ends[:-1]], ends)]
        return found

    def _learn(self, words: list[bytes]) -> None:
        """Remember new words. Lower case and composed forms are settled for Latin-1 words; others go to the library."""
        texts = b" ".join(words).decode(errors="replace").lower().split(" ")
        whole = [i for i, t in enumerate(texts) if t.isalpha() and (t.isascii() or max(t) < "\u0100")]
        self.words.update(zip([words[i] for i in whole], self._merged([texts[i] for i in whole])))
        taken = set(whole)
        mixed = [i for i in range(len(words)) if i not in taken]
        cut = [(words[i], self.piece.findall(texts[i])) for i in mixed if max(texts[i]) < "\u0100"]
        ids = {p: self.words.get(p.encode()) for _, found in cut for p in found}
        pieces = [p for p, own in ids.items() if own is None]
        ids.update(zip(pieces, self._merged(pieces)))
        self.words.update([(word, b"".join([ids[p] for p in found])) for word, found in cut])
        others = [words[i] for i in mixed if max(texts[i]) >= "\u0100"]
        if others:
            self.words.update(zip(others, self._library([w.decode(errors="replace") for w in others])))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self._library([t.decode(errors="replace") for t in texts])
        words = []
        for text in texts:
            if b"<|" in text:  # may hold a special token, which is read as written
                words.append(None)
                continue
            text = text.lower() + b" "
            if not _RUN_OF_MARKS.search(text):  # then commas and full stops at word ends are pieces of their own
                text = text.replace(b", ", b" , ").replace(b". ", b" . ").replace(b".\n", b" . ")
            words.append(text.split())
        if len(self.words) > self.remembered:  # words that come up again soon move over from the older ones
            self.older, self.words = self.words, {}
        new = set().union(*filter(None, words)).difference(self.words)
        unknown = new.difference(self.older)
        new -= unknown
        self.words.update(zip(new, map(self.older.__getitem__, new)))
        if unknown:
            self._learn(list(unknown))
        get = self.words.__getitem__
        return [
            b"".join(map(get, own)) if own is not None else self._library([text.decode(errors="replace")])[0]
            for own, text in zip(words, texts)
        ]


def encoder(definition: str) -> TextEncoder:
    """This worker's encoder for a tokenizer definition (the file's JSON text)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if definition not in _loaded:
        _loaded[definition] = TextEncoder(definition)
    return _loaded[definition]


def text_groups(column: pa.Array, limit: int = 1 << 18):
    """(first row, texts as bytes) for runs of rows of about ``limit`` bytes together; a null is an empty text."""
    group, size, first = [], 0, 0
    for i, text in enumerate(column.cast(pa.large_binary()).fill_null(b"")):
        group.append(text.as_py())
        size += len(group[-1])
        if size >= limit:
            yield first, group
            group, size, first = [], 0, i + 1
    if group:
        yield first, group
    release_memory()
