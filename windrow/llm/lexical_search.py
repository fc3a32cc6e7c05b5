"""Rank all documents against many queries with BM25, without indexing the documents.

Query terms are compiled into an Aho-Corasick automaton (Aho and Corasick, "Efficient String Matching", 1975). Each term
is padded with spaces so that it matches only whole terms once a text's separators are replaced by spaces. The automaton
is broadcast and scans the texts twice: once for corpus statistics and once for scoring. Posting lists map its matches
to the queries containing each term. No text is shuffled or stored; each task emits only counts and its top-k documents.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    regexp_extract_all,
)
from pyspark.sql.pandas.types import to_arrow_type

from windrow.llm.batches import (
    ASCII_NON_ALPHANUMERIC,
    lengths_to_offsets,
    map_batches,
    slice_batches,
    to_utf8_buffers,
)
from windrow.llm.columns import lower_ascii, text_or_empty
from windrow.llm.ranking import (
    TopKAccumulator,
    merge_top_k,
    batch_queries,
    on_executors,
)
from windrow.sources.stores import create_empty_df
from windrow.workspace import materialize

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
FOLDING = bytes.maketrans(
    string.ascii_uppercase.encode() + ASCII_NON_ALPHANUMERIC,
    string.ascii_lowercase.encode() + b" " * len(ASCII_NON_ALPHANUMERIC),
)
BLOCK_BYTES = 2 << 20
SCAN_BYTES = 1 << 18
POSTINGS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class RankingConfig:
    """Integer BM25 parameters (k1 in tenths, b in percent) and the number of results per query (``depth``)."""

    depth: int = 50
    k1_tenths: int = 20
    b_percent: int = 50


class CorpusStats(NamedTuple):
    """The number of documents with any term, their total term count, and the IDF weight of each term in a block."""

    n_documents: int
    n_terms: int
    weights: np.ndarray


class TermCounts(NamedTuple):
    """Each text's length in terms, and the term frequency (``tf``) of each matched query term, sorted by text index."""

    lengths: np.ndarray
    text_no: np.ndarray
    term_no: np.ndarray
    tf: np.ndarray


class ItemBlock(NamedTuple):
    """A block of queries and their term automaton. Term ``i`` has postings ``holders[bounds[i]:bounds[i + 1]]``."""

    keys: pa.RecordBatch
    automaton: ahocorasick.Automaton
    longest_pattern: int
    holders: np.ndarray
    bounds: np.ndarray

    def count(self, texts: pa.Array) -> TermCounts:
        """Count terms in binary texts, scanning in chunks of ``SCAN_BYTES`` regardless of text length."""
        data, text_offsets = to_utf8_buffers(
            pc.binary_join_element_wise(b" ", texts, b" ", b"")
        )
        lengths = np.zeros(len(texts), np.int64)
        pair_keys = []
        counts = []
        for start in range(0, len(data), SCAN_BYTES):
            # A term belongs to the chunk containing its trailing space, but may start in the previous chunk.
            scan_start = max(start - self.longest_pattern, 0)
            normalized = (
                data[scan_start : start + SCAN_BYTES].tobytes().translate(FOLDING)
            )
            is_space = np.frombuffer(normalized, np.uint8) == ord(" ")
            term_ends = scan_start + 1 + np.flatnonzero(is_space[1:] & ~is_space[:-1])
            lengths += np.diff(
                np.searchsorted(term_ends[term_ends >= start], text_offsets)
            )

            matches = np.fromiter(
                chain.from_iterable(self.automaton.iter(normalized.decode("latin-1"))),
                np.int64,
            )
            ends, term_idx = matches.reshape(-1, 2)[
                scan_start + matches[::2] >= start
            ].T
            text_idx = np.searchsorted(text_offsets, scan_start + ends, "right") - 1
            unique_keys, tf = np.unique(text_idx << 32 | term_idx, return_counts=True)
            pair_keys.append(unique_keys)
            counts.append(tf)
        unique_keys, pair_idx = np.unique(
            np.concatenate(pair_keys), return_inverse=True
        )
        tf = np.bincount(pair_idx, np.concatenate(counts)).astype(np.int64)
        return TermCounts(lengths, *np.divmod(unique_keys, 1 << 32), tf)

    def totals(
        self,
        n_texts: int,
        text_idx: np.ndarray,
        term_idx: np.ndarray,
        term_scores: np.ndarray,
    ) -> np.ndarray:
        """Return a text-by-query matrix holding the summed scores of the terms each pair shares."""
        n_postings = self.bounds[term_idx + 1] - self.bounds[term_idx]
        offsets = lengths_to_offsets(n_postings)
        query_idx = self.holders[
            np.arange(offsets[-1])
            + np.repeat(self.bounds[term_idx] - offsets[:-1], n_postings)
        ]
        scores = np.zeros(n_texts * len(self.keys), np.int64)
        np.add.at(
            scores,
            np.repeat(text_idx * len(self.keys), n_postings) + query_idx,
            np.repeat(term_scores, n_postings),
        )
        return scores.reshape(n_texts, -1)


def search(
    docs: DataFrame,
    queries: DataFrame,
    ranking: RankingConfig = RankingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top documents scoring above 0 for each query (``item_id``).

    ASCII letters are lowercased, query terms are deduplicated, and ties are broken by ascending id. A null or empty
    text has no terms: such a query returns nothing and such a document is not counted. Every other row of ``docs``
    contributes to the statistics, but duplicates are returned once and rows with a null id are never returned. Rows of
    ``queries`` with the same id, including null, are merged into one query. Other columns are ignored. A very long text
    needs a few times its size in memory.

    Queries are processed in blocks of ``block_bytes`` of terms; the block size does not affect the results. Each block
    scans ``docs`` twice, so pass a materialized table.
    """
    id_type = queries.select(item_id).schema[0].dataType
    key_ddl = f"item_id {id_type.simpleString()}"
    terms = array_distinct(
        regexp_extract_all(lower_ascii(text_or_empty(item_text)), lit(TERM), 0)
    )
    exploded = queries.select(
        col(item_id).alias("item_id"),
        explode(terms.cast("array<binary>")).alias("term"),
    )
    query_terms = exploded.groupBy("item_id").agg(collect_set("term").alias("terms"))
    texts = docs.select(
        col(doc_id).cast("long").alias("id"),
        text_or_empty(text).cast("binary").alias("text"),
    )

    def search_block(block: list[Row]) -> DataFrame:
        compiled = compile_items(block, to_arrow_type(id_type))
        with on_executors(docs.sparkSession, compiled) as shared:
            corpus = _compute_corpus_stats(texts, shared, len(compiled.automaton))
            top_k_fn = partial(
                _top_k_documents, shared=shared, corpus=corpus, ranking=ranking
            )
            hits = map_batches(
                texts.where("id is not null"),
                top_k_fn,
                f"{key_ddl}, score bigint, id bigint",
            )
            return materialize(
                merge_top_k(hits, ["item_id"], ranking.depth).withColumnRenamed(
                    "id", "doc_id"
                )
            )

    # Count each query's top-k buffer toward the block size too, which matters when queries are short.
    blocks = batch_queries(
        query_terms,
        lambda query: sum(map(len, query.terms)) + ranking.depth,
        block_bytes,
    )
    empty_df = create_empty_df(
        docs.sparkSession, f"{key_ddl}, rank int, doc_id bigint, score bigint"
    )
    return reduce(DataFrame.unionByName, map(search_block, blocks), empty_df)


def compile_items(queries: list[tuple], id_type: pa.DataType) -> ItemBlock:
    """Build an ``ItemBlock`` from (id, distinct UTF-8 terms) pairs. Requires at least one term."""
    postings = defaultdict(list)
    for query_idx, (_, terms) in enumerate(queries):
        for term in terms:
            postings[f" {term.decode('latin-1')} "].append(query_idx)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for term_idx, pattern in enumerate(postings):
        automaton.add_word(pattern, term_idx)
    automaton.make_automaton()
    keys = pa.record_batch(
        {"item_id": pa.array([item_id for item_id, _ in queries], id_type)}
    )
    posting_lists = list(postings.values())
    return ItemBlock(
        keys,
        automaton,
        max(map(len, postings)),
        np.concatenate(posting_lists),
        lengths_to_offsets(list(map(len, posting_lists))),
    )


def _compute_corpus_stats(
    texts: DataFrame, shared: Broadcast, n_query_terms: int
) -> CorpusStats:
    """Aggregate per-term document frequencies, the document count and the total term count, and derive IDF weights."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = ItemBlock(*shared.value)
        counters = np.zeros(n_query_terms + 2, np.int64)
        for batch in slice_batches(batches):
            counts = block.count(batch["text"])
            counters[:n_query_terms] += np.bincount(
                counts.term_no, minlength=n_query_terms
            )
            counters[n_query_terms:] += (
                np.count_nonzero(counts.lengths),
                counts.lengths.sum(),
            )
        yield pa.record_batch(
            {"counter": np.flatnonzero(counters), "n": counters[counters > 0]}
        )

    partial_counts = map_batches(
        texts.select("text"), count_partition, "counter bigint, n bigint"
    )
    aggregated = partial_counts.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_query_terms + 2, np.int64)
    totals[aggregated["counter"].to_numpy()] = aggregated["n"].to_numpy()
    *doc_freqs, n_documents, n_terms = totals.tolist()
    idf = [
        math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs
    ]
    return CorpusStats(n_documents, n_terms, np.array(idf, np.int64))


def _top_k_documents(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    corpus: CorpusStats,
    ranking: RankingConfig,
) -> Iterator[pa.RecordBatch]:
    block = ItemBlock(*shared.value)
    top_k = TopKAccumulator(len(block.keys), ranking.depth)
    texts_per_chunk = max(POSTINGS_AT_ONCE // len(block.holders), 1)
    for batch in slice_batches(batches):
        counts = block.count(batch["text"])
        ids = batch["id"].to_numpy()
        term_scores = _bm25_term_scores(counts, corpus, ranking)
        for start in range(0, len(ids), texts_per_chunk):
            n_texts = min(texts_per_chunk, len(ids) - start)
            chunk = slice(*np.searchsorted(counts.text_no, [start, start + n_texts]))
            scores = block.totals(
                n_texts,
                counts.text_no[chunk] - start,
                counts.term_no[chunk],
                term_scores[chunk],
            )
            text_idx, query_idx = np.nonzero(scores >= np.maximum(top_k.bar, 1))
            top_k.offer(query_idx, scores[text_idx, query_idx], ids[start + text_idx])
    yield top_k.to_batch(block.keys)


def _bm25_term_scores(
    counts: TermCounts, corpus: CorpusStats, ranking: RankingConfig
) -> np.ndarray:
    """Return the BM25 contribution of each (text, term) pair to a query containing that term."""
    # Use Python integers to avoid overflow on very long texts or very large corpora.
    relative_length = (
        counts.lengths.astype(object)
        * (ranking.b_percent * corpus.n_documents)
        // max(corpus.n_terms, 1)
    )
    length_percent = 100 - ranking.b_percent + relative_length.astype(np.int64)
    saturation = (
        1_000_000_000
        * counts.tf
        // (1000 * counts.tf + ranking.k1_tenths * length_percent[counts.text_no])
    )
    return corpus.weights[counts.term_no] * saturation
