"""Tests for the corpus pipeline, using synthetic documents with one test case per stage."""

import hashlib
from random import Random

import corpus_pipeline
from tests.builders import create_df
from tests.comparing import rows
from tests.llm.corpus import generate_text
from windrow.llm import jobs
from windrow.workspace import materialize

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def write_corpus(spark, data_dir, texts, labels):
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, "web", text and len(text) or None, "own")
            for doc_id, text in texts
        ],
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return jobs.read_table(spark, data_dir, "documents")


def test_each_stage_removes_only_its_target_content(spark, out):
    rng = Random(1)
    texts = {
        doc_id: generate_text(rng, 150) + " idiot" * (doc_id >= 100)
        for doc_id in range(130)
    }
    passage = generate_text(rng, 100)
    texts |= {
        1: texts[0],
        3: f"{texts[2]} more",
        4: f"A{passage}B",
        5: f"C{texts[5]}{passage}D",
        6: None,
        7: "",
    }
    docs_df = write_corpus(
        spark, out, texts.items(), [(doc_id, int(doc_id >= 100)) for doc_id in texts]
    )
    remaining_ids = set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(100, 130), (0, 6), (3,), ()]
    ):
        docs_df = materialize(stage(spark, docs_df, out))
        remaining_ids -= set(removed_ids)
        assert (
            docs_df.schema.simpleString()
            == create_df(spark, DOCUMENTS_SCHEMA, []).schema.simpleString()
        )
        assert rows(docs_df, "doc_id", "score") == [
            (doc_id, "own") for doc_id in sorted(remaining_ids)
        ]
    texts |= {4: "AB", 5: texts[5].replace(passage, "")}
    assert rows(docs_df, "doc_id", "text", "n_chars") == [
        (doc_id, texts[doc_id], len(texts[doc_id])) for doc_id in sorted(remaining_ids)
    ]
    assert rows(corpus_pipeline.pack(spark, docs_df, out), "doc_id", "start") == [
        (doc_id, 0) for doc_id in sorted(remaining_ids)
    ]


def test_empty_corpus_returns_no_sequences(spark, out):
    write_corpus(spark, out, [], [])
    assert rows(corpus_pipeline.run(spark, out)) == []


def test_remaining_text_digest_is_computed_over_raw_bytes(spark, out):
    passage = generate_text(Random(2), 100)
    write_corpus(spark, out, enumerate([f"a{passage}é", f"b{passage}è", None]), [])
    n_removed = len(passage.encode()) + 1
    remaining_bytes = [b"a\xa9", b"b\xa8"]
    expected = [
        (doc_id, n_removed + 2, n_removed, 1, hashlib.sha256(content).hexdigest())
        for doc_id, content in enumerate(remaining_bytes)
    ]
    assert rows(jobs.repeated_passages(spark, out)) == [
        *expected,
        (2, 0, 0, 0, hashlib.sha256().hexdigest()),
    ]


def test_duplicate_row_and_long_text_are_packed_once_without_truncation(spark, out):
    short_text = generate_text(Random(3), 40)
    long_text = generate_text(Random(4), 150_000)
    write_corpus(spark, out, [(1, short_text), (1, short_text), (2, long_text)], [])
    totals_df = (
        corpus_pipeline.run(spark, out).groupBy("doc_id", "doc_tokens").sum("length")
    )
    (_, short_tokens, short_packed_tokens), (_, long_tokens, long_packed_tokens) = rows(
        totals_df
    )
    assert (
        short_tokens == short_packed_tokens
        and long_tokens == long_packed_tokens > 150_000
    )
