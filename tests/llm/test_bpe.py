"""Tests that compare the BPE trie encoder and the decoder with the ``tokenizers`` library."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.builders import create_df
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from windrow.llm import bpe, chunks, jobs

TEXT_FRAGMENTS = [
    *"aaeeinst  \n\n\t.,'-=0é×ÿªЖ中😀  \u0085́\x1c\r<",
    "'s",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return str(tokenizer_dir / "byte_bpe_50k.json")


def generate_fuzz_texts(count):
    random = Random(1)
    texts = [
        "".join(random.choices(TEXT_FRAGMENTS, k=random.randrange(40)))
        for _ in range(count)
    ]
    return texts + [
        fragment * n
        for fragment in [*TEXT_FRAGMENTS, "ab", "the"]
        for n in (2, 3, 5, 8, 33, 130)
    ]


def test_trie_encoder_matches_library_across_cache_evictions(vocabulary, monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED_BYTES", 50_000)
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = generate_fuzz_texts(4000)
    encoder = chunks.ChunkEncoder(tokenizer, bpe.TrieEncoder(tokenizer))
    encoded = [
        ids
        for i in range(0, len(texts), 500)
        for ids in encoder(pa.array(texts)[i : i + 500]).to_pylist()
    ]
    assert encoded == [encoding.ids for encoding in tokenizer.encode_batch(texts)]


def test_chunk_encoder_matches_normalizing_tokenizer(tokenizer_dir):
    tokenizer, texts = Tokenizer.from_file(
        str(tokenizer_dir / "word_bpe_49k.json")
    ), generate_fuzz_texts(2000)
    texts += [text.upper() for text in texts]

    def encode_words(words):
        return {
            word: chunks.id_bytes(token.id for token in tokenizer.model.tokenize(word))
            for word in words
        }

    encoded = chunks.ChunkEncoder(tokenizer, encode_words)(pa.array(texts)).to_pylist()
    assert encoded == [encoding.ids for encoding in tokenizer.encode_batch(texts)]


def test_round_trip_preserves_edge_case_and_duplicate_texts(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "a  <|endoftext|>b"] * 2
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = [
        (doc_id, tokenizer.encode(text or "").ids, text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert (
        rows(
            bpe.round_trip(documents(spark, texts), vocabulary),
            "doc_id",
            "token_ids",
            "decoded",
        )
        == expected
    )


def test_decode_matches_library_for_arbitrary_ids(spark, vocabulary):
    random = Random(2)
    tokenizer = Tokenizer.from_file(vocabulary)
    id_lists = [
        [random.randrange(random.choice((256, 50_257))) for _ in range(size)]
        for size in range(60)
    ]
    df = create_df(
        spark,
        "at int, token_ids array<int>",
        enumerate([*id_lists, None, [None, -1, 64, 99_999]]),
    )
    expected = [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert rows(bpe.decode(df, vocabulary), "at", "decoded") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_encode_returns_no_tokens_for_null_or_empty_input(spark, vocabulary, texts):
    assert rows(bpe.encode(documents(spark, texts), vocabulary), "token_ids") == [
        ([],)
    ] * len(texts)


def test_rejects_unsupported_tokenizers(tokenizer_dir):
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.TrieEncoder(Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json")))
    no_split_tokenizer = Tokenizer(models.WordLevel({"?": 0}, "?"))
    no_split_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    with pytest.raises(ValueError, match="independently"):
        chunks.ChunkEncoder(
            no_split_tokenizer, lambda words: dict.fromkeys(words, chunks.id_bytes([0]))
        )


def test_round_trip_digests_match_library_ids_and_text(spark, tokenizer_dir, out):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.BYTE_VOCABULARY))
    expected = []
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    documents(spark, EDGE_CASE_TEXTS).write.parquet(f"{out}/documents.parquet")
    assert rows(jobs.bpe_round_trip(spark, out)) == expected
