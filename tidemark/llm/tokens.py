"""Token ids of whole texts, with known words looked up instead of encoded again.

Tokenizers split a text at white space before they merge characters, so the ids
of a text are the ids of its parts between a non-space and a space character.
Each Python worker keeps the ids of the parts it has met; only new ones go
through the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as Unicode defines it, which is what the tokenizers split at.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A word of plain letters apart from the punctuation after it, or all up to the next space.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PARTS = re.compile(f"[{_SPACE}]*{_LETTERS}(?![^{_SPACE}.,;:!?\"#$%&()*+/@_-])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_WORD = re.compile(f" ?{_LETTERS}")
_KNOWN_PARTS = 1_000_000
_LONG_PART = 40

# The character that byte-level tokenizers write for each byte: its own where it is printable, else one from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARACTERS = {byte: 0x100 + n for n, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_encoders: dict[str, Encoder] = {}


class Encoder(dict):
    """Ids of text parts as little-endian unsigned 32-bit integers, by the tokenizer file at ``path``.

    Holds up to ``_KNOWN_PARTS`` parts and then starts afresh; long parts are not held.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # the names of special tokens in a text are ordinary text
        split = self.tokenizer.pre_tokenizer
        #: Whether a word with the space before it goes to the model as it is, as one run of bytes.
        self.whole_words = (self.tokenizer.normalizer is None and isinstance(split, ByteLevel) and split.use_regex
                            and not split.add_prefix_space
                            and all(token.special for token in self.tokenizer.get_added_tokens_decoder().values()))
        self.model = self.tokenizer.model

    def __missing__(self, part: str) -> bytes:
        if self.whole_words and _WORD.fullmatch(part):  # a third of the time that the tokenizer takes around its model
            tokens = self.model.tokenize(part.encode().decode("latin-1").translate(_BYTE_CHARACTERS))
            ids = array("I", [token.id for token in tokens]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()
        if len(part) <= _LONG_PART:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > _KNOWN_PARTS:
            self.clear()
        return b"".join(map(self.__getitem__, _PARTS.findall(text)))


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept from task to task until it is released."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def release_encoders() -> None:
    """Free the worker's encoders with all parts they hold; the next text to encode loads them again."""
    _encoders.clear()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_texts(texts: pa.Array, path: str, end_id: int):
    """The ids of each text (null: empty) followed by ``end_id``, as arrays of unsigned 32-bit integers."""
    encode, end = encoder(path).encode, np.array([end_id], dtype="<u4").tobytes()
    for text in pc.fill_null(texts, ""):
        yield np.frombuffer(encode(text.as_py()) + end, dtype="<u4")
