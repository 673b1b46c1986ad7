"""Token ids of a corpus as Arrow files of equal-length sequences, in document order.

Each file holds record batches with a fixed-size list of ids and one of mask bits for each
sequence.  Such lists lie back to back in the file, so a training job maps it into memory and
reads any sequence without copying or parsing.  Two further columns name the documents that begin in
a sequence, and where.  The folder may be on any file system that Arrow opens by its address.
"""

from __future__ import annotations

import functools
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadmart.llm.text_units import Memo, looked_up, text_words
from roadmart.session import stored

LENGTH = 2048
_ROWS = 512  # sequences in a record batch


def _cuts_before_marks(tokenizer: Tokenizer) -> bool:
    """Whether letters and the punctuation after them are always tokenized apart, so that a word is the same with and without."""
    if tokenizer.pre_tokenizer is None or any(re.search("[A-Za-z][.,;:!?]", t.content) for t in tokenizer.get_added_tokens_decoder().values()):
        return False
    return all(tokenizer.pre_tokenizer.pre_tokenize_str(f"a{mark}{rest}")[0][1] == (0, 1) for mark in ".,;:!?" for rest in ("", "b", "1", "."))


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[Memo, bool]:
    """Parts of texts -> ids as bytes, and whether parts also end before punctuation; for tokenizers that drop white space."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(new: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(new), 20_000):
            texts = [part.decode() for part in new[start:start + 20_000]]
            for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                yield array("I", found.ids).tobytes()

    return Memo(encode, size=300_000), _cuts_before_marks(tokenizer)


def _schema(width: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(width, LENGTH)), ("mask", pa.list_(pa.bool_(), LENGTH)),
                      ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int32()))])


def _sequences(ids: np.ndarray, starts: np.ndarray, doc_ids: list, width: pa.DataType) -> pa.RecordBatch:
    """Rows of ``LENGTH`` ids, the last one filled up with zeros outside the mask; ``starts`` are the documents' places."""
    rows = -(-len(ids) // LENGTH)
    full = np.zeros(rows * LENGTH, np.uint32)
    full[: len(ids)] = ids
    first = np.searchsorted(starts, np.arange(rows + 1) * LENGTH).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.FixedSizeListArray.from_arrays(pa.array(full).cast(width), LENGTH),
        pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(full)) < len(ids)), LENGTH),
        pa.ListArray.from_arrays(first, pa.array(doc_ids, pa.int64())),
        pa.ListArray.from_arrays(first, pa.array((starts % LENGTH).astype(np.int32)))], schema=_schema(width))


def write_sequences(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Write the ids of all texts in ascending id order; gives ``part, path, n_tokens`` of each file.

    The tokenizer must drop white space.  Special strings inside texts are handled as the library does by
    default, and none are added; each document ends with ``end_id``.  A NULL or empty text has only that.
    Documents without an id come first.  A file that is written again has the same content.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rstrip("/").rsplit("/", 1)[-1]
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def run(batches):
        (memo, before_marks), end = _encoder(SparkFiles.get(name)), np.array([end_id], np.uint32).tobytes()
        width = pa.uint16() if max(Tokenizer.from_file(SparkFiles.get(name)).get_vocab_size(), end_id + 1) <= 1 << 16 else pa.uint32()
        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        path = f"{root}/part-{part:05d}.arrow"
        draft = f"{path}.{TaskContext.get().taskAttemptId()}"
        waiting, starts, doc_ids, total = [], [], [], 0
        open_ids = 0

        def flush(last: bool) -> None:
            """Write what fills whole batches, or everything."""
            nonlocal waiting, starts, doc_ids, open_ids
            flat = np.frombuffer(b"".join(waiting), np.uint32)
            size = len(flat) if last else len(flat) // (LENGTH * _ROWS) * (LENGTH * _ROWS)
            places = np.array(starts, np.int64)
            for at in range(0, size, LENGTH * _ROWS):
                to = min(at + LENGTH * _ROWS, size)
                low, high = np.searchsorted(places, [at, to])
                writer.write_batch(_sequences(flat[at:to], places[low:high] - at, doc_ids[low:high], width))
            done = int(np.searchsorted(places, size))
            waiting, open_ids = [flat[size:].tobytes()], len(flat) - size
            starts, doc_ids = [int(p) - size for p in places[done:]], doc_ids[done:]

        store.create_dir(root, recursive=True)
        with store.open_output_stream(draft) as sink, pa.ipc.new_file(sink, _schema(width)) as writer:
            for whole in batches:
                for row in range(0, whole.num_rows, 1000):
                    batch = whole.slice(row, 1000)
                    words, firsts = text_words(batch.column("text"), before_marks)
                    ids, places = looked_up(words, memo)
                    edges = places[firsts].tolist()
                    for doc_id, begin, to in zip(batch.column("doc_id").to_pylist(), edges, edges[1:]):
                        starts.append(open_ids)
                        doc_ids.append(doc_id)
                        waiting += ids[begin:to], end
                        open_ids += (to - begin) // 4 + 1
                        total += (to - begin) // 4 + 1
                    if open_ids >= LENGTH * _ROWS:
                        flush(last=False)
            flush(last=True)
        store.move(draft, path)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_tokens": [total]},
                                         pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_tokens", pa.int64())]))

    return stored(ordered.mapInArrow(run, "part int, path string, n_tokens long"), "token-files")


def _open(store: fs.FileSystem, path: str) -> pa.ipc.RecordBatchFileReader:
    local = isinstance(store, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))


def read_documents(reader: pa.ipc.RecordBatchFileReader) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, in order; a document may cross sequences and batches."""
    doc_id, parts = None, None
    for k in range(reader.num_record_batches):
        batch = reader.get_batch(k)
        ids = batch.column("ids").flatten().to_numpy(zero_copy_only=True)
        used = batch.column("mask").flatten().true_count
        firsts = np.repeat(np.arange(batch.num_rows) * LENGTH, batch.column("doc_starts").value_lengths().to_numpy())
        places = batch.column("doc_starts").flatten().to_numpy() + firsts
        at = 0
        for place, new_id in zip(places.tolist(), batch.column("doc_ids").flatten().to_pylist()):
            if parts is not None:
                yield doc_id, np.concatenate([*parts, ids[at:place]])
            doc_id, parts, at = new_id, [], place
        if parts is not None:
            parts.append(ids[at:used])
    if parts is not None:
        yield doc_id, np.concatenate(parts)


def read_token_documents(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in the files that ``write_sequences`` names.

    ``start`` counts the ids of all documents before it, and the CRC-32 is that of the ids as
    little-endian 32-bit integers.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))

    def run(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch["path"], batch["first"]):
                rows = []
                for doc_id, ids in read_documents(_open(store, path)):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                found = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield found.astype({"doc_id": "Int64"})

    return placed.repartition(max(1, files.count())).mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
