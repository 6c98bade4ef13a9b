from collections import Counter, defaultdict
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.brute_force import pack_ids
from tests.llm.builders import documents, make_edge_case_corpus, words
from tickloom.llm import packing
from tickloom.llm.support.tokenization import resolve_tokenizer_path


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("word_bpe_49k.json")


def group_by_window(pieces):
    windows = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        windows[piece.sequence_id].append(piece)
    return windows


def test_index_scores_match_bm25_with_global_corpus_stats(spark):
    random = Random(1)
    corpus = [words(random, random.randrange(60)) for _ in range(200)]
    texts = [" ".join(text) for text in corpus]
    weighting = packing.CorpusStats.of(documents(spark, enumerate(texts))).weighting()
    bags = packing.BagOfWordsBatch.of([text.encode() for text in texts[:120]])
    weights = weighting.weights(
        bags.terms, bags.frequencies, np.repeat(bags.n_words, bags.n_terms)
    )
    index = packing.InvertedIndex(bags.terms, weights, bags.n_terms)

    doc_freq = Counter(w for text in corpus for w in set(text))
    avg_doc_length = np.mean([*map(len, corpus)])

    def compute_bm25(word, text):
        idf = log(1 + (200 - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
        tf = text.count(word)
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(text) / avg_doc_length))

    for seed in range(10):
        expected = [
            sum(compute_bm25(word, text) for word in set(corpus[seed]))
            for text in corpus[:120]
        ]
        assert index.scores(seed) == pytest.approx(expected, rel=1e-4)


def test_top_unused_neighbors_fill_window_and_split_document_seeds_next():
    doc_terms = [[1, 2], [9], [2], [1, 2, 3], [2, 4], [4]]
    terms = np.concatenate(doc_terms)
    n_terms = np.array([*map(len, doc_terms)])
    index = packing.InvertedIndex(terms, np.ones(len(terms)), n_terms)
    assert packing.compute_packing_order(index, [3, 3, 3, 3, 3, 3], window=10) == [
        0,
        3,
        2,
        4,
        5,
        1,
    ]


def test_partial_count_rows_are_bounded_regardless_of_vocabulary_size():
    texts = [
        " ".join(f"w{word}" for word in range(start, 30_000, 2))
        for start in (0, 1, 20_000)
    ]
    (columns,) = packing._count([pa.record_batch({"text": texts})])
    assert len(columns[0]) <= 1024
    batch = pa.record_batch([*columns], ["block", "cells", "counts"])
    assert packing._sum_block_counts([batch, batch]).sum(axis=1)[:3].tolist() == [
        70_000,
        6,
        70_000,
    ]


def test_pruning_packed_documents_from_index_preserves_order(monkeypatch):
    random = Random(4)
    calls = []
    original_scores = packing.InvertedIndex.scores
    texts = [
        " ".join(words(random, random.randrange(60))).encode() for _ in range(200)
    ] * 2
    bags = packing.BagOfWordsBatch.of(texts)
    index = packing.InvertedIndex(bags.terms, 1 / bags.frequencies, bags.n_terms)
    n_tokens = (bags.n_words + 1).tolist()

    def spy_scores(self, seed):
        calls.append((seed, self.size))
        return original_scores(self, seed)

    monkeypatch.setattr(packing.InvertedIndex, "scores", spy_scores)
    order = packing.compute_packing_order(index, n_tokens, 64)
    assert calls and all(
        0.6 * size < len(texts) - order.index(seed) for seed, size in calls
    )
    monkeypatch.setattr(packing, "_UNUSED_SHARE", 0)
    assert order == packing.compute_packing_order(index, n_tokens, 64)


def test_packs_every_token_of_edge_case_rows_exactly_once_without_gaps(spark, path):
    rows = make_edge_case_corpus()
    tokenizer = Tokenizer.from_file(path)
    packed_df = packing.pack_documents(
        documents(spark, rows), path, 1, 128, shard_bytes=5000
    ).cache()
    pieces = packed_df.collect()
    assembled = packing.assemble_windows(packed_df, 128, 0).collect()
    packed_df.unpersist()

    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, len(ids), *item) for doc_id, ids in encoded for item in enumerate(ids)
    )

    windows = group_by_window(pieces)
    padded_shards = []
    for sequence_id, ids, lengths in assembled:
        assert [piece.offset for piece in windows[sequence_id]] == [
            0,
            *np.cumsum(lengths)[:-1],
        ]
        padding = pack_ids([0] * (128 - sum(lengths)))
        assert ids == b"".join(piece.ids for piece in windows[sequence_id]) + padding
        padded_shards += [sequence_id >> 32] if padding else []
    assert len(assembled) == len(windows) and 1 < len(padded_shards) == len(
        set(padded_shards)
    )


def test_windows_group_documents_by_topic(spark, path):
    random = Random(2)
    topics = ["sun sea sand wave", "cat dog fox owl", "red blue pink gold"]
    texts = [" ".join(random.sample(topics[i % 3].split(), 3)) for i in range(60)]
    pieces = packing.pack_documents(
        documents(spark, enumerate(texts)), path, 1, 16
    ).collect()
    window_topics = [
        {piece.doc_id % 3 for piece in window}
        for window in group_by_window(pieces).values()
    ]
    assert [len(topic_ids) for topic_ids in window_topics] == [1] * 15


def test_duplicate_texts_do_not_skew_shards(spark, path):
    duplicates_df = documents(spark, enumerate(["the very same sentence"] * 1000))
    pieces = packing.pack_documents(
        duplicates_df, path, 1, 50, shard_bytes=10_000
    ).collect()
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 200
    assert packing.pack_documents(duplicates_df.limit(0), path, 1, 50).isEmpty()
