"""Token ids of texts by a public byte-level vocabulary, without loss: every byte of a text is in its ids."""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

from wardmart.llm.bpe import byte_symbols

#: How this kind of vocabulary splits a text before merging: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Encodes texts in tasks; ``path`` names the vocabulary in the JSON form of the ``tokenizers`` library.

    The file is read once and broadcast; its size does not depend on the texts. Special tokens count as
    such where a text holds them. A null text has no ids.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        merged = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        self._shared = spark.sparkContext.broadcast((ranks, special))

        self._encoding: tiktoken.Encoding | None = None  # made by the first text of a task

    def encode(self, text: str | None) -> np.ndarray:
        if self._encoding is None:
            ranks, special = self._shared.value
            self._encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        return self._encoding.encode_to_numpy(text or "", allowed_special="all")
