"""Public tokenizers as encoders of texts of any length."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain

import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: Split pattern and end-of-text mark that belong to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Characters after which a text is encoded in parts.
PART_CHARS = 1_000_000
#: White space in a row on which the fast encoder runs out of stack (it does at about a million).
LONG_SPACE = re.compile(r"\s{200000}")
CUT = re.compile(r"(?<=\S) (?=\S)")
WORD = re.compile(r" +[^ ]*")
#: Encoded words that are remembered at most.
REMEMBERED = 300_000


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """A long text in parts that both tokenizers encode as they do the whole.

    Each part but the first begins with a single space between two other
    characters, before which every token ends.
    """
    start = 0
    while len(text) - start > size and (cut := CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class ByteEncoder:
    """The byte-level BPE vocabulary ``byte_bpe_50k``."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.lengths = [len(token) for token in sorted(ranks, key=ranks.__getitem__)] + [len(END_OF_TEXT)]
        self.folder = folder

    def ids(self, text: str, special: bool = False) -> list[int]:
        """Token ids; with ``special`` the end-of-text mark is one token, else plain text."""
        if len(text) > 200_000 and LONG_SPACE.search(text):
            slow = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            slow.encode_special_tokens = not special
            return slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all") if special and END_OF_TEXT in text else self.fast.encode_ordinary(text)


class PieceEncoder(dict):
    """The vocabulary ``piece_bpe_32k``, which puts a space before each text.

    None of its pieces goes on after a word into the next space, so every word is
    encoded on its own, with the spaces before it, and remembered.
    """

    def __init__(self, folder: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        pieces = [self.model.id_to_piece(number) for number in range(self.model.vocab_size())]
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()
                      for number, piece in enumerate(pieces)]

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        # An empty text gets no space.
        self[word] = found = self.model.encode(word[1:]) if word != " " else [self.model.piece_to_id("▁")]
        return found

    def ids(self, spaced: str) -> list[int]:
        """Token ids of a text given with its leading space."""
        return list(chain.from_iterable(map(self.__getitem__, WORD.findall(spaced))))
