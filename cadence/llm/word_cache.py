"""Token ids of whole texts through the tokenizers library, encoding each distinct word once.

A tokenizer that splits text before merging never merges across a white-space border, so
a text's ids are those of its words in order. Words repeat; a bounded cache keeps their
ids and whole batches are assembled from it with array operations.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np

_TWO_SPACES = re.compile(r"\s\s")
_BORDER = re.compile(r"(?<=\S)(?=\s)")
#: New words encoded as one text, as each call to the library costs as much as some words.
_TOGETHER = 500


class _Numbers(dict):
    """Numbers words in order of appearance and remembers the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


class _Growing:
    """An array that values are appended to."""

    def __init__(self, kind):
        self.room, self.used = np.zeros(1 << 16, kind), 0

    def append(self, values: np.ndarray) -> None:
        used = self.used + len(values)
        if used > len(self.room):
            room = np.zeros(2 * used, self.room.dtype)
            room[:self.used] = self.room[:self.used]
            self.room = room
        self.room[self.used:used] = values
        self.used = used


class WordCacheEncoder:
    """Encodes texts with the tokenizer file at ``path``, without special tokens.

    spaces: "drop" for a vocabulary that ignores white space, "lead" for one whose words
    carry the space before them. At most about ``max_words`` words are kept.
    """

    def __init__(self, path: str, spaces: str, max_words: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        if spaces not in ("drop", "lead"):
            raise ValueError("spaces is 'drop' or 'lead'")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.pieces = self._words if spaces == "drop" else self._spaced_words
        # Between two words, these borders always give one and the same id of their own.
        self.border, self.mark = (" 0 ", "0") if spaces == "drop" else ("\n", "\n")
        self.border_id = self.tokenizer.encode(self.border, add_special_tokens=False).ids[0]
        self.joinable = self._plain if spaces == "drop" else self._after_one_space
        self.max_words = max_words
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.ids = _Growing(np.uint32)
        self.starts = _Growing(np.int64)
        self.sizes = _Growing(np.int32)

    @staticmethod
    def _words(text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    @staticmethod
    def _spaced_words(text: str) -> list[str]:
        if "\0" in text or _TWO_SPACES.search(text):
            return _BORDER.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")

    @staticmethod
    def _plain(word: str) -> bool:
        return "0" not in word

    @staticmethod
    def _after_one_space(word: str) -> bool:
        return word[:1] == " " and not word[1:2].isspace()

    def _add(self, new: list[str]) -> None:
        """Append the ids of new words, in order."""
        together = np.fromiter(map(self.joinable, new), bool, len(new))
        joined = [w for w, t in zip(new, together, strict=True) if t]
        alone = [w for w, t in zip(new, together, strict=True) if not t]
        texts = [self.border.join(joined[i:i + _TOGETHER]) + self.border for i in range(0, len(joined), _TOGETHER)]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts + alone, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum())
        first = lengths[:len(texts)].sum()
        sizes = np.zeros(len(new), np.int64)
        borders = np.flatnonzero(flat[:first] == self.border_id)
        sizes[together] = np.diff(borders, prepend=-1) - 1
        sizes[~together] = lengths[len(texts):]
        starts = np.zeros(len(new), np.int64)
        starts[together] = borders - sizes[together]
        starts[~together] = first + np.cumsum(sizes[~together]) - sizes[~together]
        self.starts.append(starts + self.ids.used)
        self.sizes.append(sizes)
        self.ids.append(flat)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts behind each other, and the number of ids of each text."""
        if len(self.numbers) > self.max_words:
            self._clear()
        words: list[str] = []
        ends = np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            words += self.pieces(text)
            ends[i + 1] = len(words)
        at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.numbers.new:
            self._add(self.numbers.new)
            self.numbers.new.clear()
        sizes = self.sizes.room[at]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids.room[np.repeat(self.starts.room[at] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, np.diff(total[ends])
