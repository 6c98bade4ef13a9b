"""Tests for the predefined queries and corpus pipeline on realistic, edge-case and empty tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.brute_force import pack_ids
from tests.llm.builders import CONFLICTING_COLUMN_NAMES, make_edge_case_corpus
from tickloom.llm import queries
from tickloom.llm.__main__ import main
from tickloom.llm.datasets import load
from tickloom.llm.support.tasks import stored
from tickloom.llm.support.tokenization import resolve_tokenizer_path

SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint"
)
EXPECTED_SCHEMAS = {
    queries.nearest_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.packed_windows: PIECES_SCHEMA,
    queries.toxicity_scores: f"{SCORES_SCHEMA}, n_passages int",
    queries.sentencepiece_round_trip: (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    ),
    queries.embedding_duplicates: (
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    ),
    queries.repeated_passages: (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ),
    queries.shingle_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.quality_scores: SCORES_SCHEMA,
    queries.token_store_round_trip: (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    ),
    corpus_pipeline.run: f"{PIECES_SCHEMA}, ids binary",
}


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


@pytest.fixture(scope="module")
def texts(data_dir):
    rows = read(data_dir, "documents").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def encode_texts(tokenizer_name, texts, eos_id):
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch(list(texts))
    return [[*encoding.ids, eos_id] for encoding in encodings]


def run_reference_sql(sql, data_dir, table_name):
    with duckdb.connect() as connection:
        return sorted(
            connection.register(table_name, read(data_dir, table_name))
            .sql(sql)
            .fetchall()
        )


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, data_dir, tmp_path, query
):
    for table_name in ("documents", "embeddings", "labels"):
        pq.write_table(
            read(data_dir, table_name)[:0], tmp_path / f"{table_name}.parquet"
        )
    result_df = query(spark, str(tmp_path))
    assert (
        ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
        and not result_df.collect()
    )


def test_nearest_neighbours_recall_is_at_least_90_percent(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read(data_dir, "embeddings").to_pylist()
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    expected = {
        (query_id, *hit)
        for query_id in query_ids
        for hit in brute_force.nearest(vectors, query_id, 20)
    }
    actual = queries.nearest_neighbours(spark, data_dir).drop("rank").collect()
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_packed_windows_preserve_all_tokens_with_low_padding(spark, data_dir, texts):
    token_ids = dict(zip(texts, encode_texts("word_bpe_49k.json", texts.values(), 1)))
    chunks = queries.packed_windows(spark, data_dir).collect()
    for doc_id, start, length, checksum, *_ in chunks:
        assert checksum == zlib.crc32(
            pack_ids(token_ids[doc_id][start : start + length])
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert 2048 * len({chunk.sequence_id for chunk in chunks}) < 1.01 * total_tokens


@pytest.mark.parametrize(
    ("query", "task"),
    [
        (queries.toxicity_scores, queries.TOXICITY_TASK),
        (queries.quality_scores, queries.QUALITY_TASK),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path, query, task
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % task.folds == task.held_fold

    labels = {
        row["doc_id"]: row[task.column] for row in read(data_dir, "labels").to_pylist()
    }
    predictions = sorted(query(spark, data_dir).collect())
    assert all(row.held_out == is_held_out(row.doc_id) for row in predictions)
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in labels
    ]
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in held_out_rows
    )
    assert confusion_matrix[0, 0] + confusion_matrix[1, 1] >= 0.92 * len(held_out_rows)
    assert (
        confusion_matrix[0, 0] > confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > confusion_matrix[1, 0]
    )

    flipped_labels = [
        {"doc_id": doc_id, task.column: label ^ is_held_out(doc_id)}
        for doc_id, label in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(read(data_dir, "documents"), tmp_path / "documents.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == predictions


def test_sentencepiece_digests(spark, data_dir, texts):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    encoded = tokenizer.encode(list(texts.values()), add_bos=True, add_eos=True)
    assert sorted(queries.sentencepiece_round_trip(spark, data_dir).collect()) == [
        (
            doc_id,
            len(ids),
            sha256(pack_ids(ids)),
            sha256(tokenizer.decode(ids).encode()),
        )
        for doc_id, ids in zip(texts, encoded)
    ]


def test_embedding_duplicates(spark, data_dir):
    rows = [tuple(row.values()) for row in read(data_dir, "embeddings").to_pylist()]
    actual = queries.embedding_duplicates(spark, data_dir).collect()
    assert {row.vec_id: row[1:3] for row in actual} == brute_force.cluster_by_cosine(
        rows, 0.93
    )
    assert sorted(actual) == run_reference_sql(
        queries.EMBEDDING_CLUSTERS_SQL, data_dir, "embeddings"
    )


def test_repeated_passages(spark, data_dir, texts):
    sizes = [len(text.encode()) for text in texts.values()]
    assert sorted(queries.repeated_passages(spark, data_dir).collect()) == [
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, (spans, retained_bytes) in zip(
            texts, sizes, brute_force.repeats(texts.values(), 200)
        )
    ]


def test_shingle_duplicates(spark, data_dir, texts):
    actual = queries.shingle_duplicates(spark, data_dir).collect()
    assert {row.doc_id: row[1:] for row in actual} == brute_force.cluster_by_jaccard(
        texts, 3, 0.9
    )
    assert sorted(actual) == run_reference_sql(
        queries.SHINGLE_CLUSTERS_SQL, data_dir, "documents"
    )


def test_token_store_checksums(spark, data_dir, texts):
    expected, start = [], 0
    for doc_id, ids in zip(texts, encode_texts("byte_bpe_50k.json", texts.values(), 0)):
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_ids(ids))))
        start += len(ids)
    assert sorted(queries.token_store_round_trip(spark, data_dir).collect()) == expected


def test_queries_run_by_name(spark, data_dir, tmp_path, texts):
    main(
        [
            "sentencepiece_round_trip",
            "--data-dir",
            data_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows == len(texts)


def test_pipeline_applies_every_stage_with_edge_case_rows(spark, data_dir):
    edge_case_rows = [
        (doc_id and doc_id - 10_000, text) for doc_id, text in make_edge_case_corpus()
    ]
    extra_columns = (
        f"1 AS `{name}`" for name in CONFLICTING_COLUMN_NAMES if name != "source"
    )
    edge_case_df = spark.createDataFrame(
        edge_case_rows, "doc_id long, text string"
    ).selectExpr("*", *extra_columns)
    stage_dfs = [
        load(spark, data_dir, "documents").unionByName(
            edge_case_df, allowMissingColumns=True
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    *rows_by_stage, cleaned_rows, chunks = (df.collect() for df in stage_dfs)
    assert all(
        Counter(after) < Counter(before)
        for before, after in zip(rows_by_stage, rows_by_stage[1:])
    )
    deduplicated_texts = [row.text for row in rows_by_stage[-1]]
    texts_before_dedup = dict(enumerate(row.text for row in set(rows_by_stage[-2])))
    clusters = brute_force.cluster_by_jaccard(texts_before_dedup, 5, 0.8)
    assert len(deduplicated_texts) == len(
        {component_id for _, component_id in clusters.values()}
    )
    expected_texts = [
        retained.decode(errors="ignore")
        for _, retained in brute_force.repeats(deduplicated_texts, 200)
    ]
    assert sorted(row.text or "" for row in cleaned_rows) == sorted(expected_texts)
    assert all(
        row.n_chars == len(row.text) for row in cleaned_rows if row.text is not None
    )
    token_ids = encode_texts("word_bpe_49k.json", expected_texts, 1)
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids))
