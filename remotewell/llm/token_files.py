"""Token-id files with keyed access.

A file holds the ids of a run of documents as raw little-endian integers, 16 bit
wide where the vocabulary allows, so that training code can map it into memory.
Behind them lie the keys and ends of the documents, and a minimal perfect hash
index from key to document with a stored fingerprint per slot: a lookup takes a
constant number of reads, and a key that isn't there is recognised.  A JSON
footer, whose length is the last eight bytes, tells where each section lies.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remotewell.llm.common import filesystem, key_and_text
from remotewell.llm.perfect_hash import PerfectHash, fingerprint
from remotewell.llm.tokens import encoder, vocabulary_size

#: A file is closed once it holds this many ids.
FILE_TOKENS = 1 << 24
MANIFEST = ("file string, partition int, part int, documents long, tokens long, "
            "first_key long, last_key long")


def write_file(uri: str, keys: pa.Array, ids: list[np.ndarray], dtype: str, attempt: str = "") -> None:
    """Write one file; ``keys`` are ascending, nulls first.  It appears whole or not at all."""
    nulls = keys.null_count
    named = keys.fill_null(0).to_numpy().astype(np.int64)
    distinct, first = np.unique(named[nulls:], return_index=True)
    index = PerfectHash.build(distinct)
    slots = index.slots(distinct)
    prints, place = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.uint32)
    prints[slots], place[slots] = fingerprint(distinct), first + nulls
    sections = {"keys": named, "ends": np.cumsum([len(x) for x in ids], dtype=np.int64),
                "bits": np.packbits(index.bits), "fingerprints": prints, "documents": place}
    system, path = filesystem(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path + attempt) as out:
        for x in ids:
            out.write(x.astype(dtype).tobytes())
        footer = {"dtype": dtype, "null_keys": nulls, "levels": index.sizes, "sections": {}}
        for name, values in sections.items():
            footer["sections"][name] = [out.tell(), len(values), values.dtype.str]
            out.write(values.tobytes())
        footer = json.dumps(footer).encode()
        out.write(footer + len(footer).to_bytes(8, "little"))
    if attempt:
        system.move(path + attempt, path)


class TokenFile:
    """Keyed and sequential reading of one file."""

    def __init__(self, uri: str) -> None:
        system, path = filesystem(uri)
        self.source = system.open_input_file(path)
        size = self.source.size()
        length = int.from_bytes(self.source.read_at(8, size - 8), "little")
        self.footer = json.loads(self.source.read_at(length, size - 8 - length))
        self.keys, self.ends = self._section("keys"), self._section("ends")
        self.starts = np.concatenate([[0], self.ends[:-1]]) if len(self.ends) else self.ends
        levels = self.footer["levels"]
        self.index = PerfectHash(levels, np.unpackbits(self._section("bits"), count=sum(levels)).astype(bool))
        self.fingerprints, self.documents = self._section("fingerprints"), self._section("documents")
        self.dtype = np.dtype(self.footer["dtype"])

    def _section(self, name: str) -> np.ndarray:
        at, count, dtype = self.footer["sections"][name]
        return np.frombuffer(self.source.read_at(count * np.dtype(dtype).itemsize, at), dtype)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The document number of each key, the first one of a repeated key; -1 where the key is absent."""
        slots = self.index.slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == fingerprint(keys[known])
        out = np.full(len(keys), -1, np.int64)
        out[known] = self.documents[slots[known]]
        return out

    def read(self, first: int, last: int) -> np.ndarray:
        """The ids ``first`` to ``last`` (exclusive) of the file."""
        width = self.dtype.itemsize
        return np.frombuffer(self.source.read_at((last - first) * width, first * width), self.dtype)

    def get(self, key: int) -> np.ndarray | None:
        """The ids of one document, or None if the key is absent."""
        doc = int(self.find(np.array([key]))[0])
        return None if doc < 0 else self.read(int(self.starts[doc]), int(self.ends[doc]))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                 end_id: int = 0) -> None:
    """Encode all documents into files under ``path``, in ascending key order over all files.

    Keys are integers.  Each document ends with ``end_id``; a null or empty text
    is that id alone.  Documents with a null key come first and can only be read
    in sequence; repeated keys are all kept.  The table of files is written last.
    """
    rows = key_and_text(docs, key, text).withColumn("doc_id", F.col("doc_id").cast("long"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer), TaskContext.get()
        dtype = "<u2" if vocabulary_size(tokenizer) <= 1 << 16 and end_id < 1 << 16 else "<u4"
        keys, held, waiting, part = [], [], 0, 0

        def close() -> pa.RecordBatch:
            own = pa.concat_arrays(keys)
            uri = f"{path}/ids/part-{task.partitionId():05d}-{part:05d}.tok"
            write_file(uri, own, held, dtype, f".{task.taskAttemptId()}")
            return pa.RecordBatch.from_pydict({
                "file": [uri], "partition": pa.array([task.partitionId()], pa.int32()),
                "part": pa.array([part], pa.int32()), "documents": [len(held)], "tokens": [waiting],
                "first_key": own[:1], "last_key": own[-1:]})

        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                piece = batch.slice(i, 256)
                ids = [np.append(x, np.uint32(end_id)).astype(dtype) for x in encode(piece["text"].to_pylist())]
                keys.append(piece["doc_id"])
                held.extend(ids)
                waiting += sum(map(len, ids))
                if waiting >= FILE_TOKENS:
                    yield close()
                    keys, held, waiting, part = [], [], 0, part + 1
        if held:
            yield close()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{path}/files")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read all files back, one row per document.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` as little-endian unsigned 32-bit integers.  Each document with a key
    is found through the index of its file.
    """
    files = spark.read.schema(MANIFEST).parquet(f"{path}/files")
    order = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    based = files.select("file", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                file = TokenFile(uri)
                nulls = file.footer["null_keys"]
                found = np.concatenate([np.arange(nulls), file.find(file.keys[nulls:])])
                again = np.flatnonzero(np.diff(found, prepend=-1) == 0)
                for i in again:  # a repeated key: its documents follow one another
                    found[i] = i
                for i in range(0, len(found), 1024):
                    docs = found[i:i + 1024]
                    starts, ends = file.starts[docs], file.ends[docs]
                    ids = file.read(int(starts[0]), int(ends[-1])).astype("<u4")
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(file.keys[docs], mask=docs < nulls),
                        "start": before + starts, "n_tokens": ends - starts,
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts - starts[0], ends - starts[0])],
                                        pa.binary())})

    spread = based.repartitionByRange(max(1, files.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
