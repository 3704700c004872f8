r"""Token ids of whole texts with a published byte-level vocabulary, as packed little-endian numbers.

The vocabulary never joins a character with white space after it, nor a letter
with a punctuation mark, so a text may be cut there without changing its ids.
The cuts of many texts are found on their bytes at once.  Every distinct piece
is encoded once by the tokenizers library and remembered: real text repeats its
words.  New pieces of many texts go through the library together, and the known byte
length of each token says where one piece ends and the next begins.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

# The characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"  # letters that no normal form changes
MARKS = ".,;:!?*$#%&|"  # a word of letters ends before one of these
WORD = re.compile(f"[{SPACE}][^{SPACE}]+")
LETTERS = re.compile(f" [{LATIN}]+")
REMEMBERED = 250_000  # pieces in each of a worker's two memories
LONGEST = 32  # characters of a remembered piece


def _table(characters: str, size: int) -> np.ndarray:
    """For every number that ``size`` bytes can make, whether they are one of the ``characters``."""
    table = np.zeros(256 ** size, bool)
    found = (c.encode() for c in map(chr, range(0x3001)) if re.match(f"[{characters}]", c))
    table[[int.from_bytes(c, "big") for c in found if len(c) == size]] = True
    return table


SPACES, LETTERS_OF, MARKS_OF = ([_table(c, size) for size in (1, 2)] for c in (SPACE, LATIN, MARKS))
LONG_SPACES = [int.from_bytes(c.encode(), "big") for c in map(chr, range(0x800, 0x3001)) if re.match(f"[{SPACE}]", c)]


def piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the pieces of some texts begin in their joined UTF-8 bytes; ``texts`` are the places where texts begin.

    A piece ends before white space, and a word of plain letters also before a
    punctuation mark.
    """
    space, letter = SPACES[0][data], LETTERS_OF[0][data]
    wide = np.flatnonzero(data[:-1] >= 0xc2)
    pair = data[wide].astype(np.int32) << 8 | data[wide + 1]
    for flags, table in ((space, SPACES[1]), (letter, LETTERS_OF[1])):
        at = wide[table[pair]]
        flags[at] = flags[at + 1] = True
    some = np.flatnonzero((pair >= 0xe100) & (pair < 0xe400))  # all white space of three bytes begins like this
    at = wide[some]
    at = at[np.isin(pair[some] << 8 | data[np.minimum(at + 2, len(data) - 1)], LONG_SPACES)]
    space[at] = space[at + 1] = space[at + 2] = True

    begins = np.zeros(len(data), bool)
    begins[texts[texts < len(data)]] = True
    after_space, after_letter = begins.copy(), ~begins
    after_space[1:] |= space[:-1]
    after_letter[1:] &= letter[:-1]
    after_letter[:1] = False
    words = np.flatnonzero(letter & ~after_letter)
    ends = np.flatnonzero(MARKS_OF[0][data] & after_letter)
    begins |= space & ~after_space
    begins[ends[after_space[words[np.searchsorted(words, ends) - 1]]]] = True
    return np.flatnonzero(begins)


def share_vocabulary(spark: SparkSession, tokenizer_dir: str | None) -> Broadcast:
    """Broadcast the vocabulary file (under 2 MB, whatever the corpus); the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> "TokenEncoder":
    """The encoder of this Python worker, which later tasks find with its memory filled."""
    return TokenEncoder(definition)


class TokenEncoder:
    """Encodes texts with the vocabulary in ``definition``, the text of a tokenizers JSON file.

    ``width`` is the number of bytes an id takes: 2 if the whole vocabulary
    fits, else 4.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(definition)
        # The vocabulary writes a space as this letter.  Words of letters need no further splitting, so their merges
        # are all there is to do.
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ")[0][0]
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        # The vocabulary writes bytes that cannot be printed as letters from U+0100 on, in their order.  These are the
        # ones in words of letters.
        hidden = [*range(0x21), *range(0x7f, 0xa1), 0xad]
        self.written = [(" ", f" {self.space}"), *((chr(b), chr(0x100 + i)) for i, b in enumerate(hidden) if b > 0x7f)]
        self.known, self.older = {}, {}
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        added = self.tokenizer.get_added_tokens_decoder()
        # In the vocabulary one character stands for one byte; added tokens are plain text.
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.sizes[i] = len(token.encode()) if i in added else len(token)

    def _ids(self, text: str, letters: bool = False) -> np.ndarray:
        """Ids of ``text``; with ``letters`` it holds only words of plain letters, each after one space."""
        tokenizer = self.merges if letters else self.tokenizer
        if letters:
            text = text.encode().decode("latin-1")
            for byte, letter in self.written:
                text = text.replace(byte, letter)
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, f"<u{self.width}")

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces: words after one white space all at once, anything else alone."""
        recalled = {p: self.older[p] for p in filter(self.older.__contains__, pieces)}
        self.known.update(recalled)
        pieces = pieces.difference(recalled)
        plain = list(filter(LETTERS.fullmatch, pieces))
        pieces = pieces.difference(plain)
        other = list(filter(WORD.fullmatch, pieces))
        for words in filter(None, (plain, other)):
            ids = self._ids("".join(words), letters=words is plain)
            ends = np.cumsum(list(map(len, map(str.encode, words))))
            cuts = (self.width * (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1)).tolist()
            data = ids.tobytes()
            self.known.update(zip(words, [data[a:b] for a, b in zip([0, *cuts], cuts)], strict=True))
        for piece in pieces.difference(other):
            self.known[piece] = self._ids(piece).tobytes()

    def encode(self, texts: list[str | None] | pa.StringArray) -> list[bytes]:
        """The ids of every text, ``width`` bytes each; a null text has none."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        texts = pa.array(texts, pa.string()).fill_null("")
        places = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        if not len(places) or places[0] == places[-1]:
            return [b""] * len(texts)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[places[0]:places[-1]]
        places = places - places[0]
        starts = piece_starts(data, places[:-1])
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)),
                                             pa.py_buffer(data)).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        values = list(map(self.known.get, distinct))
        fresh = {distinct[i]: i for i, value in enumerate(values) if value is None}
        self._learn(set(fresh))
        for piece, i in fresh.items():
            values[i] = self.known[piece] if len(piece) <= LONGEST else self.known.pop(piece)
        ids = pa.array(values, pa.large_binary()).take(pieces.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(starts, places)].tolist()
        data = memoryview(ids.buffers()[2])
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]
