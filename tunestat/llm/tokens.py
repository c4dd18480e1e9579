"""Token ids and token counts of whole texts with a public tokenizer file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A text may be cut after a visible character that a blank or line feed follows: no token spans that place.
SAFE_END = re.compile(r"\S(?=[ \n])")
BATCH_BYTES = 1 << 20
#: How byte-level tokenizers split a text before they merge bytes, unless their file says otherwise.
#: The last two parts are for blanks before a word and at the end.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same where no two blanks follow each other; without a look ahead it is faster.
SINGLE_BLANK_SPLIT = BYTE_LEVEL_SPLIT.replace(r"\s+(?!\S)|\s+", r"\s")
MORE_BLANKS = re.compile(r"\s\s")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, without truncation or padding; one for each worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def shown_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merge_ranks(settings: dict) -> dict[bytes, int] | None:
    """A vocabulary as merge ranks, which encode several times faster; None where ranks cannot express it.

    They can for byte-level BPE without normalizer and options, when merges
    are numbered in the order in which they apply.
    """
    model, split = settings["model"], settings["pre_tokenizer"] or {}
    options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    if (model["type"] != "BPE" or any(model.get(o) for o in options) or settings["normalizer"]
            or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True)):
        return None
    byte, ids = shown_bytes(), model["vocab"]
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(set(merged)) or len(merged) + 256 != len(ids):
        return None
    return {bytes(byte[c] for c in token): i for token, i in ids.items()}


class Encoder:
    """Token ids of texts exactly as the tokenizer gives them, without the special tokens it can add.

    Texts that hold the string of a special token, and all texts if the
    vocabulary has no form as ranks, go through the tokenizer itself.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        settings = json.loads(self.tokenizer.to_str())
        self.special = [token["content"] for token in settings["added_tokens"]]
        self.ranks = merge_ranks(settings)
        if self.ranks:
            from tiktoken import Encoding

            self.any_blanks, self.single_blanks = (
                Encoding("ranks", pat_str=split, mergeable_ranks=self.ranks, special_tokens={})
                for split in (BYTE_LEVEL_SPLIT, SINGLE_BLANK_SPLIT))

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        plain = [bool(self.ranks) and not any(s in text for s in self.special) for text in texts]
        rest = iter(self.tokenizer.encode_batch_fast([t for t, p in zip(texts, plain) if not p],
                                                     add_special_tokens=False))

        def ranked(text: str) -> np.ndarray:
            encoding = self.any_blanks if MORE_BLANKS.search(text) else self.single_blanks
            return encoding.encode_to_numpy(text, disallowed_special=())

        return [ranked(text) if p else np.array(next(rest).ids, np.uint32) for text, p in zip(texts, plain)]


@lru_cache(maxsize=4)
def load_encoder(path: str) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(path)


def safe_pieces(text: str, size: int) -> list[str]:
    """The text in pieces of about ``size`` characters whose tokens together are the text's tokens."""
    pieces, start = [], 0
    while len(text) - start > size and (end := SAFE_END.search(text, start + size)):
        pieces.append(text[start:end.end()])
        start = end.end()
    return [*pieces, text[start:]]


def count_tokens(texts: list[str | None], path: str, piece_chars: int = 16_384) -> np.ndarray:
    """Tokens of each text, encoded in batches of about a megabyte of UTF-8."""
    encoder, counts = load_encoder(path), np.zeros(len(texts), np.int64)
    batch: list[tuple[int, str]] = []
    size = 0

    def encode():
        np.add.at(counts, [row for row, _ in batch], [len(ids) for ids in encoder.ids([p for _, p in batch])])

    for row, text in enumerate(texts):
        for piece in safe_pieces(text or "", piece_chars):
            batch.append((row, piece))
            size += len(piece.encode())
            if size >= BATCH_BYTES:
                encode()
                batch, size = [], 0
    if batch:
        encode()
    return counts


def token_count(text: Column, path: str) -> Column:
    """The number of tokens of each whole text, without added special tokens; null and empty texts have none.

    Special strings inside a text count as the tokenizer counts them by default.
    """

    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts.to_pylist(), path))

    return F.arrow_udf(counted, "long").asNondeterministic()(text.cast("string"))
