"""Token ids as Arrow stream files of equal-length sequences.

Documents are packed end to end, in doc_id order, into rows of `length` ids. Each file is an
uncompressed Arrow stream with one row per sequence:

- ids      fixed_size_list<uint16 or uint32>  the token ids, padded with 0 in a file's last row
- mask     fixed_size_list<bool>              false where `ids` is padding
- doc_ids  list<int64>                        the documents that end in this row
- ends     list<int32>                        where in the row each of them ends

Fixed-size lists lie in one buffer, so a memory-mapped file gives any sequence without a copy.
A document never spans two files.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.batches import text_slices
from souk.llm.bpe import load_encoder
from souk.llm.storage import settle
from souk.session import new_work_dir

FILE_IDS = 16 << 20


def _open_folder(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a shared folder as executors reach it."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return pa.fs.FileSystem.from_uri(uri)


def _schema(length: int, vocabulary: int) -> pa.Schema:
    kind = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length),
                      "doc_ids": pa.list_(pa.int64()), "ends": pa.list_(pa.int32())})


def _pack(parts: list[tuple[pa.Array, np.ndarray, np.ndarray]], schema: pa.Schema) -> pa.RecordBatch:
    """The rows of one file from slices of (doc_ids, ids, ends)."""
    length = schema.field("ids").type.list_size
    ids = np.concatenate([p[1] for p in parts])
    shifts = np.cumsum([0] + [len(p[1]) for p in parts])
    ends = np.concatenate([p[2] + shift for p, shift in zip(parts, shifts)])
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, schema.field("ids").type.value_type.to_pandas_dtype())
    padded[:len(ids)] = ids
    # A document that ends with a row belongs to that row: its end is 1 to `length`.
    row_of = (ends - 1) // length
    lists = pa.array(np.searchsorted(row_of, np.arange(rows + 1)), pa.int32())
    doc_ids = pa.concat_arrays([p[0].cast(pa.int64()) for p in parts])
    return pa.RecordBatch.from_arrays([
        pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), length),
        pa.ListArray.from_arrays(lists, doc_ids),
        pa.ListArray.from_arrays(lists, pa.array((ends - row_of * length).astype(np.int32))),
    ], schema=schema)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, length: int = 2048,
                      end_id: int = 0, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode every whole text, end it with `end_id` and write the ids below `folder`.

    Returns the list of files (file, n_ids long): file names sort as the documents do. Rows
    with a null text count as empty and hold the end id alone; equal doc_ids stand side by
    side. `folder` must be reachable by executors through pyarrow (local mount, hdfs, s3,
    gs). A file appears under its final name once it is complete, so a task that is run
    again replaces it with the same content.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (fs, path) = load_encoder(tokenizer_file), _open_folder(folder)
        schema, partition = _schema(length, len(encoder.pieces)), TaskContext.get().partitionId()
        parts, held, files = [], 0, []

        def close() -> None:
            batch = _pack(parts, schema)
            name = f"tokens-{partition:07d}-{len(files):05d}.arrows"
            scratch = f"{path}/_{name}-{uuid.uuid4().hex}"
            with fs.open_output_stream(scratch) as sink, pa.ipc.new_stream(sink, schema) as writer:
                writer.write_table(pa.Table.from_batches([batch]), max_chunksize=1024)
            fs.move(scratch, f"{path}/{name}")
            files.append((name, held))

        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                ids, ends = encoder.encode(part.column(1))
                ids = np.insert(ids, ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
                parts.append((part.column(0), ids, ends))
                held += len(ids)
                if held >= file_ids:
                    close()
                    parts, held = [], 0
        if parts:
            close()
        yield pa.RecordBatch.from_pydict({"file": [f[0] for f in files], "n_ids": [f[1] for f in files]},
                                         schema=pa.schema({"file": pa.string(), "n_ids": pa.int64()}))

    fs, path = _open_folder(folder)
    fs.create_dir(path, recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return settle(ordered.mapInArrow(write, "file string, n_ids long"), "token-files")


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """The documents in files that write_token_files() has written.

    Returns (doc_id long, start long, n_tokens long, ids_crc32 long): how many ids stand
    before the document in all files, how many it has with its end id, and the CRC-32 of
    those ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                table = pa.ipc.open_stream(content.as_buffer()).read_all().combine_chunks()
                rows = table.to_batches()[0]
                ids, length = rows["ids"].flatten().to_numpy(), rows.schema.field("ids").type.list_size
                first = np.repeat(np.arange(len(rows)) * length, np.asarray(rows["ends"].value_lengths()))
                bounds = np.append(0, first + rows["ends"].flatten().to_numpy())
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(os.path.basename(name), len(bounds) - 1), rows["doc_ids"].flatten(),
                    pa.array(bounds[:-1]), pa.array(np.diff(bounds)),
                    pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64()),
                ], ["file", "doc_id", "at", "n_tokens", "ids_crc32"])

    # One row per file, a few thousand times fewer than documents.
    before = settle(files.select("file", (F.sum("n_ids").over(Window.orderBy("file")) - F.col("n_ids")).alias("before")),
                    "token-file-starts")
    found = (spark.read.format("binaryFile").option("pathGlobFilter", "tokens-*.arrows").load(folder)
             .select("path", "content")
             .mapInArrow(read, "file string, doc_id long, at long, n_tokens long, ids_crc32 long"))
    return found.join(before, "file").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write all documents to token files in a new shared folder and index them from there."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "tokens")
    return read_token_files(spark, folder, write_token_files(docs, folder, tokenizer_file))
