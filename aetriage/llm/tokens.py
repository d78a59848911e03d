"""Token ids of whole texts by a tokenizer file that never joins words.

Such a vocabulary drops white space and splits texts there first, so the ids of a
text are those of its space-separated parts in a row.  Most parts come up again and
again; each task encodes a part once and looks it up from then on.
"""

from __future__ import annotations

import os
import re
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

#: Distinct parts that a task remembers before it starts anew (about 250 MB).
REMEMBERED = 1_500_000

#: A special token, which no ordinary text is encoded to.
_JOINT = "<|endoftext|>"

#: A word of small letters that the tokenizer neither changes nor divides before it encodes.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")

#: Signs that end such a word.
_WORD_END = re.compile(r"[!-/:-@[-`{-~](?<=[a-zß-öø-ÿ].)[!-/:-@[-`{-~]*+(?= |$)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``).

    Tasks get the content, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class PartTable:
    """Ids of the space-separated parts of texts, found once per part."""

    def __init__(self) -> None:
        self._forget()

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts back to back, and how many each has."""
        raise NotImplementedError

    def split(self, text: str) -> list[str]:
        """Parts whose ids in a row are those of the text."""
        return text.split(" ")

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 12, np.int64)

    def _learn(self, parts: list[str]) -> None:
        first = len(self._number)
        self._fill(parts, first)
        self._number.update(zip(parts, range(first, first + len(parts))))

    def _fill(self, parts: list[str], first: int) -> None:
        """Put the ids of these parts into the table from row ``first`` on."""
        ids, sizes = self.encode_parts(parts)
        ends = self._ends[first] + np.cumsum(sizes)
        while len(self._ends) <= first + len(parts):
            self._ends = np.concatenate((self._ends, np.zeros_like(self._ends)))
        while len(self._ids) < ends[-1]:
            self._ids = np.concatenate((self._ids, np.zeros_like(self._ids)))
        self._ids[self._ends[first]:ends[-1]] = ids
        self._ends[first + 1:first + len(parts) + 1] = ends

    def rows(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the table's row of each part; new parts are taken in together."""
        split = [self.split(text) for text in texts]
        parts = set().union(*split)
        new = parts.difference(self._number)
        if len(self._number) + len(new) > REMEMBERED:
            self._forget()
            new = parts
        if new:
            self._learn(list(new))
        return [np.fromiter(map(self._number.__getitem__, own), np.int64, len(own))
                for own in split]

    def count_of(self, at: np.ndarray) -> int:
        """How many ids the parts in these rows have."""
        return int((self._ends[at + 1] - self._ends[at]).sum())

    def ids_of(self, at: np.ndarray) -> np.ndarray:
        """The ids of the parts in these rows of the table."""
        starts = self._ends[at]
        sizes = self._ends[at + 1] - starts
        before = np.cumsum(sizes) - sizes
        return self._ids[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


class _Numbers(dict):
    """Numbers parts as they are asked for; ``new`` lists those that came last."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self)
        self.new.append(part)
        return number


class PartEncoder(PartTable):
    """Encodes by a tokenizer file; ids equal those of the whole text."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_str(content)
        self._words = Tokenizer(self._tokenizer.model)
        self._words.pre_tokenizer = Sequence([
            WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._tokenizer.get_vocab()
        self._is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_end[[n for token, n in vocabulary.items() if token.endswith(
            self._words.model.end_of_word_suffix)]] = True
        super().__init__()

    def _forget(self) -> None:
        super()._forget()
        self._number = _Numbers()

    def rows(self, texts: list[str]) -> list[np.ndarray]:
        """Looks every part up once, new or not."""
        if len(self._number) > REMEMBERED:
            self._forget()
        found = [np.fromiter(map(self._number.__getitem__, own), np.int64, len(own))
                 for own in map(self.split, texts)]
        if new := self._number.new:
            self._fill(new, len(self._number) - len(new))
            self._number.new = []
        return found

    def split(self, text: str) -> list[str]:
        """Fewer distinct parts: the vocabulary has no upper case and splits words from signs.

        Texts with a special token, which is told by its case, or with a capital sigma,
        whose small form depends on its place, stay as they are.  So do those in which a
        small letter, unlike its capital, is composed with the mark behind it.
        """
        if "<|" not in text and "Σ" not in text:
            small = text.lower()
            if is_normalized("NFC", small):
                text = _WORD_END.sub(r" \g<0>", small.replace("\n", " "))
        return text.split(" ")

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Plain words, which most parts are, skip the tokenizer's search for where to divide."""
        plain = np.fromiter(map(bool, map(_PLAIN.fullmatch, parts)), bool, len(parts))
        sizes, ids = np.zeros(len(parts), np.int64), []
        for of, encode in ((plain, self._encode_words), (~plain, self._encode_others)):
            own = [parts[k] for k in np.flatnonzero(of)]
            found, sizes[of] = encode(own) if own else (np.zeros(0, np.uint32), 0)
            ids.append(found)
        encoded = np.zeros(sizes.sum(), np.uint32)
        in_word = np.repeat(plain, sizes)
        encoded[in_word], encoded[~in_word] = ids
        return encoded, sizes

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The last token of every word is marked as such in the vocabulary."""
        ids = []
        for k in range(0, len(words), 1 << 16):
            own = words[k:k + (1 << 16)]
            ids += [np.array(found.ids, np.uint32) for found in self._words.encode_batch_fast(
                [" ".join(own[r:r + 64]) for r in range(0, len(own), 64)],
                add_special_tokens=False)]
        ids = np.concatenate(ids)
        return ids, np.diff(np.flatnonzero(self._is_end[ids]), prepend=-1)

    def _encode_others(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Parts are encoded in rows, with a special token between them, which costs less."""
        rows, plain = [], [part for part in parts if "<|" not in part]
        if len(plain) < len(parts):
            rows, plain = [[part] for part in parts], []
        rows += [plain[k:k + 256] for k in range(0, len(plain), 256)]
        joint, ids, sizes = self._tokenizer.token_to_id(_JOINT), [], []
        for k in range(0, len(rows), 4096):
            own = rows[k:k + 4096]
            for row, found in zip(own, self._tokenizer.encode_batch_fast(
                    [_JOINT.join(row) for row in own], add_special_tokens=False)):
                found = np.array(found.ids, np.uint32)
                if len(row) == 1:
                    sizes.append([len(found)])
                else:
                    cuts = np.flatnonzero(found == joint)
                    sizes.append(np.diff(np.r_[-1, cuts, len(found)]) - 1)
                    found = np.delete(found, cuts)
                ids.append(found)
        return np.concatenate(ids), np.concatenate(sizes).astype(np.int64)
