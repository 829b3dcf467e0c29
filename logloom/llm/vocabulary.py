"""Byte-level BPE vocabularies loaded from public tokenizer files."""

import base64
import json
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

NO_TOKEN = -1


class Vocabulary:
    """BPE tokens and their merge pairs. A token's id is its rank: lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        bytes_by_id = {rank: token_bytes for token_bytes, rank in ranks.items()}
        self.size = max(bytes_by_id) + 1
        self.spellings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(self.size)], pa.binary()
        )
        self.lengths = np.array(
            [len(bytes_by_id.get(token_id, b"")) for token_id in range(self.size)]
        )
        self.byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.merges = {
            _find_merge_pair(token_bytes, ranks): rank
            for token_bytes, rank in ranks.items()
            if len(token_bytes) > 1
        }
        pairs = np.array(list(self.merges), np.int64).reshape(-1, 2)
        self._merged = np.array([*self.merges.values(), self.size])
        self._pairs = pd.Index(pairs[:, 0] * self.size + pairs[:, 1])
        self.right_parts = np.full(self.size, NO_TOKEN)
        self.right_parts[self._merged[:-1]] = pairs[:, 1]

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {
                base64.b64decode(encoded_token): int(rank)
                for encoded_token, rank in filter(None, lines)
            }
        )

    @classmethod
    def from_tokenizer_json(cls, path: str | Path) -> "Vocabulary":
        """Load a byte-level BPE model saved by the ``tokenizers`` library, excluding special tokens."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        is_standard_byte_level = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            not is_standard_byte_level
            or pre_tokenizer["add_prefix_space"]
            or tokenizer["normalizer"]
        ):
            raise ValueError(f"{path} is no plain byte-level tokenizer.")
        merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
        if sorted(merged_tokens, key=model["vocab"].get) != merged_tokens:
            raise ValueError(
                f"The ids of {path} do not follow the order of its merges."
            )
        byte_decoder = _bytes_by_symbol()
        return cls(
            {
                bytes(map(byte_decoder.get, token)): model["vocab"][token]
                for token in [*byte_decoder, *merged_tokens]
            }
        )

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``size`` if the pair has no merge rule."""
        return self._merged[self._pairs.get_indexer(left * self.size + right)]


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _find_merge_pair(token_bytes: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the two token ids that remain after applying lower-ranked merges to a token's bytes."""
    token_rank = ranks[token_bytes]
    parts = [token_bytes[index : index + 1] for index in range(len(token_bytes))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in zip(parts, parts[1:])
        ]
        if (min_rank := min(pair_ranks)) >= token_rank:
            raise ValueError(
                f"Token {token_rank} cannot be merged from tokens of lower rank."
            )
        index = pair_ranks.index(min_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def _bytes_by_symbol() -> dict[str, int]:
    """Map tokenizer symbols to bytes. Visible Latin-1 bytes represent themselves; the rest count up from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }
