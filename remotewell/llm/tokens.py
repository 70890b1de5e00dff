"""Fast exact tokenisation of many texts inside one task.

Byte-pair tokenizers that cut a text at white space and between letters and
punctuation before merging give every stretch of characters the same ids
wherever it stands.  Natural text repeats its words, so each distinct stretch is
encoded once and the ids of a text are put together from there.  Stretches that
are plain words skip the tokenizer's splitting and go straight to its model, many
at a time.
The ids are those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa

#: Latin letters and ASCII punctuation, as parts of a character class.  İ is left out: in lower case it
#: ends in a combining mark, which joins the punctuation behind it.
LETTER, MARK = "A-Za-zÀ-ÖØ-öø-įı-ɏ", r"!-/:-@\[-`{-~"
#: Kinds of characters.
BLANK, LATIN, PUNCTUATION, OTHER = range(4)
#: The kind of each character up to the last Latin letter; digits count as letters.
KIND = np.array([BLANK if c in " \n" else LATIN if re.match(f"[0-9{LETTER}]", c) else PUNCTUATION if re.match(f"[{MARK}]", c)
                 else OTHER for c in map(chr, range(0x250))], np.uint8)
#: The kind of each byte in UTF-8, those of longer characters left open.
BYTE = np.where(np.arange(256) < 128, KIND[:256], OTHER).astype(np.uint8)
#: A stretch that is one pre-token, spelled letter by letter.
WORD = re.compile(rf" ?[{LETTER}]+")
#: White space other than blanks and line feeds may belong to one pre-token with them.
OTHER_SPACE = re.compile(r"[^\S \n]|[\x85᠎​﻿]")
PROBE = "It's  a non-stop test,\n\n of 12 Words \n and\nlines.  Ça va? (x2), camelCase... 'Où'! \n"
#: Distinct stretches a worker remembers (about 250 bytes each).  Later ones are encoded
#: once per chunk of texts; the frequent ones are known by then.
MEMORY = 400_000
#: Characters handled at a time.
CHUNK = 4_000_000
#: Words given to the model at a time.
WORDS = 200


def _room(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with space for ``size`` items at least."""
    if size <= len(values):
        return values
    grown = np.zeros(max(size, len(values) * 3 // 2), values.dtype)
    grown[:len(values)] = values
    return grown


def stretches(texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """The stretches of all texts one after the other, and how many there are up to the end of each text.

    A stretch is a run of blanks with what follows up to the next blank.  If that is only Latin letters, digits and
    punctuation, it is also cut where punctuation follows a letter or digit.  No pre-token crosses a cut.
    """
    rows = pa.array(texts, pa.string())
    bounds = np.frombuffer(rows.buffers()[1], np.int32, len(texts) + 1)
    raw = np.frombuffer(rows.buffers()[2] or b"", np.uint8, bounds[-1])
    kind = BYTE[raw]
    lead = np.flatnonzero((raw >= 0xC3) & (raw <= 0xC9))  # first of the two bytes of a character from À on
    lead = lead[KIND[((raw[lead].astype(np.int64) & 31) << 6 | raw[lead + 1] & 63).clip(max=len(KIND) - 1)] == LATIN]
    kind[lead] = kind[lead + 1] = LATIN
    begins = np.zeros(len(raw) + 1, bool)
    begins[1:-1] = (kind[1:] == BLANK) & (kind[:-1] != BLANK)
    begins[bounds] = True
    cuts = np.flatnonzero((kind[1:] == PUNCTUATION) & (kind[:-1] == LATIN)) + 1
    if len(others := np.flatnonzero(kind == OTHER)):
        runs = np.flatnonzero(begins)
        plain = np.ones(len(runs), bool)
        plain[np.searchsorted(runs, others, "right") - 1] = False
        cuts = cuts[plain[np.searchsorted(runs, cuts, "right") - 1]]
    begins[cuts] = True
    places = np.flatnonzero(begins).astype(np.int32)
    found = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), rows.buffers()[2] or pa.py_buffer(b""))
    return found, np.searchsorted(places, bounds[1:])


class Encoder:
    """Encodes batches of texts with one tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()
        model = self.tokenizer.model
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        given = {c: self._given(c) for c in map(chr, range(0x250)) if c == " " or WORD.fullmatch(c)}
        probe = stretches([PROBE])[0].to_pylist()
        self.by_stretch = (self._given(PROBE) == [x for s in probe for x in self._given(s)]
                           and all(len(x) == 1 for c, x in given.items() if c != " "))
        # What the model is given for a blank and each letter, if it gets words letter by letter.
        self.spelling = {ord(c): "".join(x) for c, x in given.items()}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        # Then the tokens of a word, put together, spell the word again, and their lengths tell where it ends.
        end = isinstance(model, models.BPE) and model.end_of_word_suffix or ""
        whole = (isinstance(model, models.BPE) and not model.continuing_subword_prefix
                 and all(x in vocabulary for c in set("".join(self.spelling.values())) for x in (c, c + end)))
        self.spells = whole and all(self._given(s) == [s.translate(self.spelling)]
                                    for s in probe if WORD.fullmatch(s))
        self.letters = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.letters[list(vocabulary.values())] = [len(x.removesuffix(end)) for x in vocabulary]
        self.lines = Tokenizer(model)
        self.lines.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")

    def forget(self) -> None:
        """Give back the memory of all stretches; the worker that holds the encoder lives on."""
        self.codes: dict[str, int] = {}
        self.flat = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 14, np.int64)

    def _given(self, text: str) -> list[str]:
        """What the model is given for a text: its pre-tokens."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        if not self.tokenizer.pre_tokenizer:
            return [text]
        return [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words one after the other, and the end of each word among them."""
        spelled = [w.translate(self.spelling) for w in words]
        lines = ["\n".join(spelled[i:i + WORDS]) for i in range(0, len(spelled), WORDS)]
        found = self.lines.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in found])
        return ids, np.searchsorted(np.cumsum(self.letters[ids]), np.cumsum([len(x) for x in spelled])) + 1

    def _learn(self, stretches: list[str]) -> np.ndarray:
        """Give new stretches the codes from ``len(self.codes)`` on, plain words first; returns the code of each."""
        known = len(self.codes)
        word = np.array([self.spells and WORD.fullmatch(s) is not None for s in stretches], bool)
        order = np.argsort(~word, kind="stable")
        stretches = [stretches[i] for i in order.tolist()]
        words, others = stretches[:word.sum()], stretches[word.sum():]
        ids, ends = self._word_ids(words) if words else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        rest = self._encode(others)
        ids = np.concatenate([ids, *rest])
        ends = self.ends[known] + np.concatenate([ends, len(ids) - sum(map(len, rest)) + np.cumsum([len(x) for x in rest])])
        self.ends = _room(self.ends, known + len(stretches) + 1)
        self.flat = _room(self.flat, int(ends[-1]))
        self.flat[self.ends[known]:ends[-1]] = ids
        self.ends[known + 1:known + 1 + len(stretches)] = ends
        if known + len(stretches) <= MEMORY:
            self.codes.update(zip(stretches, range(known, known + len(stretches))))
        codes = np.empty(len(stretches), np.int64)
        codes[order] = np.arange(known, known + len(stretches))
        return codes

    def _by_stretch(self, texts: list[str]) -> list[np.ndarray]:
        split, last = stretches(texts)
        coded = split.dictionary_encode()
        parts = coded.dictionary.to_numpy(zero_copy_only=False)
        codes = np.fromiter(map(self.codes.get, parts, repeat(-1)), np.int64, len(parts))
        if len(unknown := np.flatnonzero(codes < 0)):
            own = parts[unknown].tolist()
            # Stretches with other white space are never remembered, so a text that has one always comes here.
            if OTHER_SPACE.search("".join(own)):
                odd = [bool(OTHER_SPACE.search(t)) for t in texts]
                plain = iter(self._by_stretch([t for t, o in zip(texts, odd) if not o]))
                return [self._encode([t])[0] if o else next(plain) for t, o in zip(texts, odd)]
            codes[unknown] = self._learn(own)
        codes = codes[coded.indices.to_numpy()]
        starts = self.ends[codes]
        lengths = self.ends[codes + 1] - starts
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.flat[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return [ids[a:b] for a, b in pairwise([0, *ends[last].tolist()])]

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text counts as empty."""
        texts = [t or "" for t in texts]
        if not self.by_stretch:
            return self._encode(texts)
        # A token added to the vocabulary may go across stretches; texts that hold one are encoded whole.
        if whole := {i for i, t in enumerate(texts) if any(x in t for x in self.added)}:
            others = iter(self([t for i, t in enumerate(texts) if i not in whole]))
            return [self._encode([t])[0] if i in whole else next(others) for i, t in enumerate(texts)]
        sizes = np.cumsum([0, *map(len, texts)]) // CHUNK
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
        return [ids for a, b in pairwise(cuts) if a < b for ids in self._by_stretch(texts[a:b])]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per tokenizer file and Python worker, kept between tasks."""
    return Encoder(path)


def vocabulary_size(path: str) -> int:
    return encoder(path).tokenizer.get_vocab_size()
