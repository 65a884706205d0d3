"""Binary token files: concatenated ids with Elias-Fano encoded document boundaries.

A file holds, in this order, the ids of its documents (little-endian, 2 bytes each if the
vocabulary allows, else 4), the Elias-Fano encoded ends of the documents, their Elias-Fano encoded
doc_ids, and a footer with the sizes of these parts. A folder of files is in ascending order of
doc_id; the Parquet table ``manifest`` beside them names the files that count, in their order.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.elias_fano import EliasFano
from churnwise.llm.tokens import default_tokenizer, encoder

_FOOTER = "<QQQQB8s"  # ids, documents without a doc_id, bytes of ends, of doc_ids, bytes an id
_MAGIC = b"tokfile1"
MANIFEST = "part int, file string, documents bigint, ids bigint"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_BATCH_BYTES = 4 << 20


def write_token_files(docs: DataFrame, folder: str, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into binary files in ``folder`` and return the manifest.

    ``folder`` is a new folder that all executors reach. Each task writes one file, in pieces, so
    it holds a batch of texts and one integer per document. A task that runs twice writes two
    files; the manifest names one of them. Every document ends with ``end_id``. Null and empty
    texts are the end id alone. Documents without a doc_id come first; rows with the same doc_id
    follow each other in the order of their texts. Other columns are ignored.
    """
    path = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(path)
        width = 2 if max(ids_of.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], f"<u{width}").tobytes()
        name = f"{uuid.uuid4().hex}.tokens"
        store, root = fs.FileSystem.from_uri(folder)
        keys, sizes, nameless, out = [], [], 0, None
        for batch in batches:
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}")
            nameless += batch[0].null_count
            keys.append(batch[0].drop_null().to_numpy(zero_copy_only=False))
            for text in batch[1]:
                ids = np.frombuffer(ids_of.encode(text.as_py()), "<u4").astype(f"<u{width}")
                out.write(ids.tobytes() + end)
                sizes.append(len(ids) + 1)
        if out is None:
            return
        ends = EliasFano.encode(np.cumsum(sizes)).to_bytes()
        names = EliasFano.encode(np.concatenate(keys)).to_bytes()
        out.write(ends + names + struct.pack(_FOOTER, sum(sizes), nameless, len(ends), len(names), width, _MAGIC))
        out.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          "file": [name], "documents": [len(sizes)], "ids": [sum(sizes)]})

    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the token files of ``folder``: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers, with the end id. Files are read in parallel, a few megabytes at a time.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = (manifest.select("file", F.coalesce(before, F.lit(0)).alias("start"))  # a row for each file
             .repartition(max(1, manifest.count())))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch)):
                with store.open_input_file(f"{root}/{name}") as f:
                    yield from _documents(f, start)

    return files.mapInArrow(read, DOCUMENTS)


def _documents(f: pa.NativeFile, start: int) -> Iterator[pa.RecordBatch]:
    size, tail = f.size(), struct.calcsize(_FOOTER)
    n_ids, nameless, n_ends, n_names, width, magic = struct.unpack(_FOOTER, f.read_at(tail, size - tail))
    if magic != _MAGIC:
        raise ValueError("not a token file, or one that was cut off")
    ends = EliasFano.from_bytes(f.read_at(n_ends, n_ids * width))
    names = EliasFano.from_bytes(f.read_at(n_names, n_ids * width + n_ends))
    step = max(1, _BATCH_BYTES * ends.count // (n_ids * width))
    for a in range(0, ends.count, step):
        b = min(a + step, ends.count)
        cuts = np.concatenate([ends.select(a - 1, a) if a else [0], ends.select(a, b)]).astype(np.int64)
        ids = np.frombuffer(f.read_at((cuts[-1] - cuts[0]) * width, cuts[0] * width), f"<u{width}").astype("<u4")
        keys = [None] * (min(b, nameless) - min(a, nameless))
        keys += names.select(max(a, nameless) - nameless, max(b, nameless) - nameless).tolist()
        at = cuts - cuts[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(cuts[:-1] + start), pa.array(np.diff(cuts)),
             pa.array([ids[x:y].tobytes() for x, y in zip(at[:-1], at[1:])], pa.binary())],
            names=["doc_id", "start", "n_tokens", "ids"])
