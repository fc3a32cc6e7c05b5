"""Cached tokenization that encodes each distinct word only once."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Collection, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from windrow.llm.batches import from_utf8_buffers, to_utf8_buffers

REMEMBERED_BYTES = 24 << 20
CHUNKS_PER_CALL = 4096
LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
PLAIN_WORD = re.compile(f" ?[{LATIN_LETTERS}]+")
# Leading UTF-8 bytes of the non-ASCII whitespace characters.
WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
# Covers every type of chunk boundary.
SAMPLE = f"One, two.\nThree  four.\n\nIt's 5 o'clock,  \n été, (so) e.g. x,y {LATIN_LETTERS} camelCase \n"


def id_bytes(ids: Iterable[int]) -> bytes:
    """Serialize token IDs as native 32-bit integers."""
    return array("i", ids).tobytes()


class ChunkEncoder:
    """Encodes texts to lists of token IDs chunk by chunk, using a size-limited cache of encoded chunks.

    Texts are split before a space and around a newline when a visible character follows, and between a Latin letter
    and a period or comma. Uncached chunks go through the tokenizer's normalizer and pre-tokenizer, and ``encode_words``
    returns each word's ``id_bytes``. Raises ``ValueError`` if the tokenizer merges across chunk boundaries.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        encode_words: Callable[[Collection[str]], dict[str, bytes]],
    ) -> None:
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.encode_words = encode_words
        self.special_ids = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self.spelling = {
            ord(char): self._split(f"{char}a")[0][:-1] for char in f" {LATIN_LETTERS}"
        }
        # The pre-tokenizer sees whitespace before a special token as trailing whitespace, so it must not be split.
        self.opens_word = np.arange(256) > ord(" ")
        self.opens_word[
            [*WIDE_SPACE_LEADS, *(token.encode()[0] for token in self.special_ids)]
        ] = False
        self.ends_letter = np.zeros((256, 256), bool)
        for *lead_bytes, last_byte in map(str.encode, LATIN_LETTERS):
            self.ends_letter[lead_bytes or slice(None), last_byte] = True
        # Cache in an Arrow table: it uses a fifth of the memory of a dict, and the worker retains none of it afterwards.
        self.known = self._encode([])

        samples = [SAMPLE, *(f"a  {token} b{token}c" for token in self.special_ids)]
        expected = [
            tokenizer.encode(sample, add_special_tokens=False).ids for sample in samples
        ]
        if self(pa.array(samples)).to_pylist() != expected:
            raise ValueError(
                "This tokenizer does not encode words independently of each other."
            )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_utf8_buffers(texts)
        chunk_offsets = self._chunk_bounds(data, text_offsets)
        chunks = from_utf8_buffers(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = to_utf8_buffers(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        list_offsets = id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(list_offsets, ids.view(np.int32))

    def _chunk_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        spaces = spaces[self.opens_word[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        punctuation = (
            np.flatnonzero((data[2:] == ord(".")) | (data[2:] == ord(","))) + 2
        )
        punctuation = punctuation[
            self.ends_letter[data[punctuation - 2], data[punctuation - 1]]
        ]
        for positions in (spaces, spaces[data[spaces] == ord("\n")] + 1, punctuation):
            is_boundary[positions] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        if self.known.nbytes > REMEMBERED_BYTES:
            self.known = self._encode([])
        cache_hits = self.known.filter(pc.is_in(self.known["chunk"], distinct))
        # Sort so that words with a common prefix are encoded in the same batch.
        cache_misses = distinct.filter(
            pc.invert(pc.is_in(distinct, cache_hits["chunk"]))
        ).sort()
        batches = (
            cache_misses[i : i + CHUNKS_PER_CALL]
            for i in range(0, len(cache_misses), CHUNKS_PER_CALL)
        )
        new_entries = [
            self._encode(chunks.to_numpy(zero_copy_only=False).tolist())
            for chunks in batches
        ]
        self.known, lookup = (
            pa.concat_tables([table, *new_entries])
            for table in (self.known, cache_hits)
        )
        return (
            lookup["ids"].take(pc.index_in(distinct, lookup["chunk"])).combine_chunks()
        )

    def _encode(self, chunks: list[str]) -> pa.Table:
        word_lists = [
            [c.translate(self.spelling)] if PLAIN_WORD.fullmatch(c) else self._split(c)
            for c in chunks
        ]
        ids = self.encode_words(
            {word for words in word_lists for word in words}
            - set(self.special_ids.values())
        )
        ids |= {
            special_id: id_bytes([special_id])
            for special_id in self.special_ids.values()
        }
        encoded = [b"".join(map(ids.get, words)) for words in word_lists]
        return pa.table(
            {
                "chunk": pa.array(chunks, pa.string()),
                "ids": pa.array(encoded, pa.binary()),
            }
        )

    def _split(self, chunk: str) -> list[str | int]:
        """Pre-tokenize a chunk into words in the vocabulary's alphabet, replacing special tokens with their IDs."""
        words = []
        for part in self.special_pattern.split(chunk):
            if part in self.special_ids:
                words.append(self.special_ids[part])
            else:
                normalized = (
                    self.normalizer.normalize_str(part)
                    if self.normalizer is not None
                    else part
                )
                words += [
                    word for word, _ in self.splitter.pre_tokenize_str(normalized)
                ]
        return words


def read_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizer.json`` file with truncation and padding disabled. The file is read only on the driver."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
