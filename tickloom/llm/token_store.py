"""Write and read a corpus as entropy-coded token ids, ordered by document id.

Texts are range-partitioned by id in a single shuffle and tokenized once. Each file has its own
frequency table, so files are self-contained and tasks run independently. A manifest, written
last, lists the files from successful tasks and their starting token offsets.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tickloom.llm.support.arrays import lengths_to_offsets, batch_by_size, to_binary
from tickloom.llm.support.storage import (
    created_file,
    create_output_folder,
    open_file,
    repartition_file_list,
)
from tickloom.llm.support.tasks import Columns, map_batches, steps
from tickloom.llm.support.texts import to_utf8_bytes, split_batches
from tickloom.llm.support.tokenization import TextEncoder, text_encoder
from tickloom.llm.token_file import DOCUMENT_DTYPE, TokenFile, encode_file

_MANIFEST = "manifest"
_TOKENS_PER_BATCH = 1 << 22


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 24,
    block_tokens: int = 1 << 15,
    lanes: int = 32,
) -> None:
    """Write each text's token ids, followed by ``end_id``, to a new shared folder in ``doc_id`` order.

    Files roll over after about ``file_tokens`` tokens, but a document is never split across files.
    Null texts are treated as empty. Every row is a document: null ids sort first, and duplicate ids
    are ordered by a hash of their text. Other columns are ignored, and empty input produces an
    empty manifest. ``folder`` must be an absolute path or a URI.
    """
    spark = docs.sparkSession
    broadcast_definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    folder = create_output_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        contents = _iter_file_contents(
            batches, text_encoder(broadcast_definition.value), end_id, file_tokens
        )
        for file_index, (documents, tokens) in enumerate(contents):
            name = f"tokens-{partition_id:06d}-{file_index:04d}.rans"
            with created_file(f"{folder}/{name}") as stream:
                stream.write(encode_file(documents, tokens, block_tokens, lanes))
            yield [name], [partition_id], [file_index], [len(documents)], [len(tokens)]

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = "name string, part int, number int, n_documents long, n_tokens long"
    with steps() as step:
        files = step(map_batches(sorted_docs, write_partition, schema))
        _with_start_offsets(files).write.parquet(f"{folder}/{_MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``name``, ``start`` (global token offset), and document and token counts."""
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` (global token offset) and token ``ids``.

    Files are decoded in parallel and every checksum is verified.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_file(f"{folder}/{entry['name']}") as stream:
                yield from _read_document_batches(TokenFile(stream), entry["start"])

    files = repartition_file_list(read_manifest(spark, folder))
    return map_batches(files, read_partition, "doc_id long, start long, ids binary")


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    file_tokens: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``DOCUMENT_DTYPE`` entries and tokens for each output file."""
    document_buffer = []
    token_buffer = []
    n_buffered_tokens = 0

    def flush(buffer: list[np.ndarray]) -> np.ndarray:
        concatenated = np.concatenate(buffer)
        buffer.clear()
        return concatenated

    for batch in split_batches(batches):
        ids, counts = encoder.encode(to_utf8_bytes(batch["text"]), end_id)
        documents = np.zeros(len(counts), DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        documents["id_is_null"] = (
            batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        )
        documents["n_tokens"] = counts
        document_buffer.append(documents)
        token_buffer.append(ids)
        n_buffered_tokens += len(ids)
        if n_buffered_tokens >= file_tokens:
            yield flush(document_buffer), flush(token_buffer)
            n_buffered_tokens = 0
    if n_buffered_tokens:
        yield flush(document_buffer), flush(token_buffer)


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add each file's global token offset, using prefix sums within partitions and over their totals."""
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    partition_window = Window.partitionBy("part").orderBy("number")
    start = (
        col("before_part") + F.sum("n_tokens").over(partition_window) - col("n_tokens")
    )
    files_with_offsets = files.join(
        totals.select("part", partition_offset.alias("before_part")), "part"
    )
    return files_with_offsets.select(
        "name", start.alias("start"), "n_documents", "n_tokens"
    )


def _read_document_batches(token_file: TokenFile, file_start: int) -> Iterator[Columns]:
    counts = token_file.documents["n_tokens"]
    offsets = lengths_to_offsets(counts)
    for first, n_documents in batch_by_size(counts, _TOKENS_PER_BATCH):
        batch_slice = slice(first, first + n_documents)
        tokens = token_file.read(int(offsets[first]), int(offsets[first + n_documents]))
        documents = token_file.documents[batch_slice]
        doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
        )
        yield doc_ids, file_start + offsets[batch_slice], to_binary(
            tokens, counts[batch_slice]
        )
