"""Trie-based byte-level BPE encoding, and the corresponding decoding.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). A word's encoding is therefore determined by the last token of each prefix, which
can be computed from the shorter prefixes: it is the only token ending at that position that is compatible with the
preceding token. Each task inserts its uncached words into a trie and computes these last tokens in a depth-first
traversal, so shared prefixes are encoded only once. No shuffle is required.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Tokenizer

from windrow.llm.batches import map_last_column, map_texts
from windrow.llm.chunks import ChunkEncoder, id_bytes, read_tokenizer
from windrow.llm.columns import unique_column_name

WORD_END = ""


class TrieEncoder:
    """Encodes words given in the vocabulary's byte-level alphabet, which has one printable character per byte."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        model = json.loads(tokenizer.to_str())["model"]
        if (
            model["type"] != "BPE"
            or model["end_of_word_suffix"]
            or not _build_char_to_byte_map().keys() <= model["vocab"].keys()
        ):
            raise ValueError("Only plain byte-level BPE vocabularies are supported.")
        self.id_bytes = {
            token: id_bytes([token_id]) for token, token_id in model["vocab"].items()
        }
        self.n_merges = len(model["merges"])
        # Maps each reachable token to its merge rank (-1 for single bytes), its left and right parts, and the
        # ranks of its merges with tokens to its right.
        self.tokens = {char: (-1, "", "", {}) for char in _build_char_to_byte_map()}
        for rank, (left, right) in enumerate(model["merges"]):
            if (
                left in self.tokens
                and right in self.tokens
                and self._stay_apart(left, right, rank)
            ):
                self.tokens[left][3][right] = rank
                self.tokens[left + right] = (rank, left, right, {})
        # Maps each token prefix to the multi-byte tokens that are suffixes of it, longest first.
        prefixes = {
            token[:end] for token in self.tokens for end in range(1, len(token) + 1)
        }
        self.endings = {
            p: tuple(p[i:] for i in range(len(p) - 1) if p[i:] in self.tokens)
            for p in prefixes
        }

    def __call__(self, words: Collection[str]) -> dict[str, bytes]:
        encoded = {}
        last_tokens = [""]
        stack = [(1, char, node) for char, node in _expand_trie_node(words, 0).items()]
        while stack:
            depth, suffix, node = stack.pop()
            while suffix not in self.endings:
                suffix = suffix[1:]
            del last_tokens[depth:]
            for token in self.endings[suffix]:
                prev_token = last_tokens[-len(token)]
                if not prev_token or self._stay_apart(prev_token, token, self.n_merges):
                    break
            else:
                token = suffix[-1]
            last_tokens.append(token)
            for char, child in _expand_trie_node(node, depth).items():
                if char == WORD_END:
                    encoded[child[0]] = self._trace_back(last_tokens, depth)
                else:
                    stack.append((depth + 1, suffix + char, child))
        return encoded

    def _trace_back(self, last_tokens: list[str], end: int) -> bytes:
        ids = []
        while end:
            token = last_tokens[end]
            ids.append(self.id_bytes[token])
            end -= len(token)
        return b"".join(ids[::-1])

    def _stay_apart(self, left: str, right: str, rank_limit: int) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens as they are built."""
        left_rank, _, left_suffix, merges = self.tokens[left]
        right_rank, right_prefix, _, _ = self.tokens[right]
        while merges.get(right, rank_limit) >= rank_limit:
            # Undo the later of the two merges at the boundary. On equal ranks, the left merge is applied first.
            if left_rank > right_rank:
                rank_limit = left_rank
                left_rank, _, left_suffix, merges = self.tokens[left_suffix]
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
                right_rank, right_prefix, _, _ = self.tokens[right]
            else:
                return True
        return False


class Decoder:
    """Decodes lists of token IDs to text. Unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        char_to_byte = _build_char_to_byte_map()
        vocab = {
            i: token.content.encode()
            for i, token in tokenizer.get_added_tokens_decoder().items()
        }
        vocab |= {
            i: bytes(map(char_to_byte.get, token))
            for token, i in tokenizer.get_vocab().items()
            if i not in vocab
        }
        self.token_bytes = pa.array(
            [vocab.get(i) for i in range(max(vocab) + 1)], pa.binary()
        )

    def __call__(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.token_bytes))
        )
        pieces = self.token_bytes.take(pc.if_else(is_known, flat_ids, None)).fill_null(
            b""
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), pieces),
            b"",
        )
        return [data.decode(errors="replace") for data in joined.to_pylist()]


def encode(
    df: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each text, without truncation, into a ``token_ids`` column. Null or empty text gives an empty array.

    No special tokens are added, but any that appear in the text are mapped to their IDs. Rows are encoded independently.
    """
    tokenizer = read_tokenizer(tokenizer_file)
    encoder = ChunkEncoder(tokenizer, TrieEncoder(tokenizer))
    return map_texts(
        df, text_col, lambda texts: [encoder(texts)], "token_ids array<int>", keep
    )


def decode(
    df: DataFrame, tokenizer_file: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a ``decoded`` column, including special tokens. Nulls and unknown IDs produce no text."""
    decoder = Decoder(read_tokenizer(tokenizer_file))
    ids = coalesce(col(token_ids_col), array()).alias(unique_column_name(df, "ids"))
    return map_last_column(
        df.select("*", ids), lambda id_lists: [decoder(id_lists)], "decoded string"
    )


def round_trip(
    df: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``encode`` followed by ``decode``, using one Python worker instead of two."""
    tokenizer = read_tokenizer(tokenizer_file)
    encoder = ChunkEncoder(tokenizer, TrieEncoder(tokenizer))
    decoder = Decoder(tokenizer)

    def encode_and_decode(texts: pa.Array) -> tuple[pa.ListArray, list[str]]:
        ids = encoder(texts)
        return ids, decoder(ids)

    return map_texts(
        df, text_col, encode_and_decode, "token_ids array<int>, decoded string", keep
    )


def _expand_trie_node(node: Collection[str], depth: int) -> dict[str, list[str]]:
    """Group a trie node's words into child nodes. Nodes are expanded lazily, so long words need no extra memory."""
    children: dict[str, list[str]] = {}
    for word in node:
        children.setdefault(word[depth : depth + 1], []).append(word)
    return children


def _build_char_to_byte_map() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte. Visible Latin-1 characters keep their code points."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
