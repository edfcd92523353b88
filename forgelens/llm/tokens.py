"""Token ids of whole texts, with a cache of words already seen."""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from functools import lru_cache
from itertools import islice

import sentencepiece
import tiktoken

# How byte-level vocabularies cut a text before merging bytes.
PIECES = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A single space between other characters always starts a new piece, so the
# parts between such spaces can be encoded on their own.
GAP = re.compile(r"(?<=\S) (?=\S)")
CACHED_WORDS = 400_000
LONGEST_CACHED = 48


def tokenizer_path(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the named file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def added_tokens(stored: dict) -> dict[str, int]:
    """Special tokens of a vocabulary file with their ids."""
    return {t["content"]: t["id"] for t in stored.get("added_tokens", ())}


def load_encoding(path: str) -> tiktoken.Encoding:
    """Read a byte-level BPE vocabulary from a ``tokenizers`` JSON file.

    Ids must follow the order of the merges, so that they serve as ranks.
    """
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    model, names = stored["model"], _byte_names()
    special = added_tokens(stored)
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged) or stored["pre_tokenizer"].get("add_prefix_space"):
        raise ValueError(f"{path} is not a byte-level vocabulary in merge order")
    ranks = {bytes(names[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    made = array("I", ids)
    if sys.byteorder == "big":
        made.byteswap()
    return made.tobytes()


class _Words(dict):
    """Ids of words that follow a space, or of line breaks with the word behind them."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        body = word.removeprefix("\n")
        if not body or body[0].isspace() or body[-1].isspace():
            raise LookupError("white space side by side")
        ids = packed(self.encoding.encode_ordinary(word if word[0] == "\n" else " " + word))
        if len(word) <= LONGEST_CACHED:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts with a byte-level vocabulary file.

    Strings of special tokens inside a text are ordinary text, or with ``special``
    these tokens. The result is the same as encoding each text in one piece.
    """

    def __init__(self, path: str, special: bool = False):
        self.encoding = load_encoding(path)
        with open(path, encoding="utf-8") as f:
            self.special = {t: packed([i]) for t, i in added_tokens(json.load(f)).items()} if special else {}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.vocabulary = self.encoding.n_vocab
        self.words = _Words(self.encoding)

    def encode(self, text: str | None) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit numbers; none for NULL."""
        if not text:
            return b""
        if any(t in text for t in self.special):
            return b"".join(self.special.get(part) or self._encode(part) for part in self.cut.split(text) if part)
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        if len(self.words) > CACHED_WORDS:  # words seen first are mostly the frequent ones
            kept = list(islice(self.words.items(), CACHED_WORDS // 2))
            self.words.clear()
            self.words.update(kept)
        try:
            head, *words = text.replace("\n", " \n").split(" ")
            rest = b"".join(map(self.words.__getitem__, words))
        except LookupError:  # runs of white space belong together
            head, *words = GAP.split(text)
            last = self._ids(" " + words.pop()) if words else b""  # may end in white space
            rest = b"".join(map(self.words.__getitem__, words)) + last
        return self._ids(head) + rest

    def _ids(self, text: str) -> bytes:
        return packed(self.encoding.encode_ordinary(text))

    def encode_exactly(self, text: str) -> bytes:
        """As ``encode``: these tokens always spell their text."""
        return self.encode(text)

    def token_bytes(self) -> list[bytes]:
        """The bytes of each token, by id; special tokens have none."""
        tokens = dict(zip(map(self.encoding.encode_single_token, known := self.encoding.token_byte_values()), known, strict=True))
        return [tokens.get(i, b"") for i in range(self.vocabulary)]


SPACE = "\u2581"  # stands for a space in the pieces


class PieceEncoder:
    """Encodes texts with a ``sentencepiece`` BPE model whose pieces hold spaces only at their start.

    Such a model never joins what stands before a space with the space, nor a line
    break with anything, so words are encoded on their own and remembered.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.vocabulary = self.model.vocab_size()
        pieces = [*map(self.model.id_to_piece, range(self.vocabulary))]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
            raise ValueError(f"{path} has pieces that go on behind a space or a line break")
        self.spelled = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.words: dict[str, bytes | None] = {}

    def encode_exactly(self, text: str) -> bytes | None:
        """Ids of the text as in ``packed``, or None if their pieces don't spell a space and the text."""
        words = text.replace("\n", " \n").split(" ")
        if "" in words or text[0] == "\n":  # runs of white space belong together
            return self._checked(self.model.encode(text), text)
        if len(self.words) > CACHED_WORDS:
            self.words = dict(islice(self.words.items(), CACHED_WORDS // 2))
        if unseen := list(set(words).difference(self.words)):
            for word, ids in zip(unseen, self.model.encode(unseen, num_threads=1), strict=True):
                found = self._checked(ids, word)
                # The model puts a space before each word. Before a line break there is none.
                self.words[word] = found[4:] if found and word[0] == "\n" else found
        try:
            return b"".join(map(self.words.__getitem__, words))
        except TypeError:
            return None

    def _checked(self, ids: list[int], text: str) -> bytes | None:
        if b"".join(map(self.spelled.__getitem__, ids)) != b" " + text.encode():
            return None
        return packed(ids)

    def token_bytes(self) -> list[bytes]:
        """The bytes of each piece, by id."""
        return self.spelled


@lru_cache(maxsize=4)
def shared_encoder(path: str) -> Encoder | PieceEncoder:
    """The encoder of a vocabulary file, kept with its words for later tasks of the same worker."""
    return (Encoder if path.endswith(".json") else PieceEncoder)(path)
