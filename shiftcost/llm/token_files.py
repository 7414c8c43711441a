"""Token ids of a corpus in flat files that training jobs map into memory.

Documents are written in ascending order of doc_id, a set of three files per
part: ``.ids`` holds all token ids as unsigned integers, of 16 bits if the vocabulary
allows and else of 32, ``.offsets`` where each document starts in it (unsigned 64-bit,
with the part's end as last entry), ``.docs`` the document ids (signed 64-bit), all
little-endian. The table ``index`` lists the parts and the bytes of an id. Where a part starts in the whole corpus is the
sum of the parts before it, so tasks write without knowing of each other.

Every attempt at a part writes files of its own, and only those of attempts that
succeeded are in the index, so lost executors and repeated tasks do no harm.
"""

from __future__ import annotations

import functools
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcost.llm.tokenizers import tokenizer

SHORT_IDS, IDS, OFFSETS, DOCS = np.dtype("<u2"), np.dtype("<u4"), np.dtype("<u8"), np.dtype("<i8")
# Stands for a missing doc_id in the files.
NO_DOC = np.iinfo(DOCS).min
MAX_KNOWN_WORDS = 1_000_000
MAX_KNOWN_CHARS = 64
BATCH_BYTES = 8_000_000


class WordEncoder:
    """Token ids of whole texts, each distinct word encoded once.

    Fits vocabularies whose tokens hold no blanks: there, a text's tokens are
    those of its words.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = tokenizer(vocabulary)
        self.dtype = SHORT_IDS if self.tokenizer.get_vocab_size() <= 1 << 16 else IDS
        if self.tokenizer.encode(" \n ", add_special_tokens=False).ids:
            raise ValueError(f"{vocabulary} has tokens for blanks, so words cannot be encoded apart")
        self.known: dict[str, bytes] = {}

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, all encoded as one text and told apart by where tokens begin in it."""
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        begins = [begin for begin, _ in encoded.offsets]
        ids, size = np.array(encoded.ids, self.dtype).tobytes(), self.dtype.itemsize
        cuts = [size * bisect_left(begins, at) for at in accumulate((len(word) + 1 for word in words), initial=0)]
        return [ids[a:b] for a, b in pairwise(cuts)]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as integers of the type ``dtype``."""
        words = text.replace("\n", " ").split(" ")
        parts = list(map(self.known.get, words))
        if None in parts:
            new = dict.fromkeys(word for word, part in zip(words, parts) if part is None)
            new = dict(zip(new, self._encode(list(new))))
            parts = [new[word] if part is None else part for word, part in zip(words, parts)]
            if len(self.known) < MAX_KNOWN_WORDS:  # common words come early
                self.known.update((word, ids) for word, ids in new.items() if len(word) <= MAX_KNOWN_CHARS)
        return b"".join(parts)


@functools.cache
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this process, which keeps the words it knows from task to task."""
    return WordEncoder(vocabulary)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Write the token ids of every whole text in ``docs`` (doc_id, text) to the new folder ``path``.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    A null doc_id comes first. Rows with the same doc_id follow one another in
    the order of a hash of their texts. An empty table gives an index without parts.
    """
    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        width, end = encoder.dtype.itemsize, np.array([end_id], encoder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}"
        files, folder = fs.FileSystem.from_uri(path)
        files.create_dir(folder, recursive=True)
        documents, tokens = 0, 0
        with ExitStack() as opened:
            ids, offsets, keys = (opened.enter_context(files.open_output_stream(f"{folder}/{name}.{kind}", buffer_size=1 << 20))
                                  for kind in ("ids", "offsets", "docs"))
            for batch in batches:
                starts = []
                for text in batch.column(1):
                    encoded = encoder.encode(text.as_py() or "") + end
                    ids.write(encoded)
                    starts.append(tokens)
                    tokens += len(encoded) // width
                offsets.write(np.array(starts, OFFSETS).tobytes())
                keys.write(batch.column(0).fill_null(NO_DOC).to_numpy().astype(DOCS).tobytes())
                documents += batch.num_rows
            offsets.write(np.array([tokens], OFFSETS).tobytes())
        if documents:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name],
                                              "documents": [documents], "tokens": [tokens],
                                              "id_bytes": pa.array([width], pa.int32())})

    order = [F.col("doc_id"), F.xxhash64("text")]
    parts = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(write_part, "part int, name string, documents long, tokens long, id_bytes int"))
    # The parts are written while their one-row summaries are; the sums run over these alone.
    parts.write.parquet(f"{path}/parts")
    written = docs.sparkSession.read.parquet(f"{path}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0))
    (written.withColumns({"first_document": start("documents"), "first_token": start("tokens")})
     .write.parquet(f"{path}/index"))


def open_file(uri: str) -> pa.NativeFile:
    """A file for reads at any place: mapped into memory where it is local."""
    files, path = fs.FileSystem.from_uri(uri)
    return pa.memory_map(path) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(path)


def _read(file: pa.NativeFile, dtype: np.dtype, start: int, stop: int) -> np.ndarray:
    file.seek(start * dtype.itemsize)
    return np.frombuffer(file.read_buffer((stop - start) * dtype.itemsize), dtype)


def read_part(path: str, name: str, documents: int, id_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, offsets with the end, token ids) of runs of documents of bounded size, in order."""
    ids, offsets, keys = (open_file(f"{path}/{name}.{kind}") for kind in ("ids", "offsets", "docs"))
    with ids, offsets, keys:
        at, step = 0, BATCH_BYTES // OFFSETS.itemsize
        while at < documents:
            ends = _read(offsets, OFFSETS, at, min(at + step, documents) + 1)
            n = max(1, int(np.searchsorted(ends, ends[0] + np.uint64(BATCH_BYTES // IDS.itemsize), "right")) - 1)
            ends = ends[:n + 1]
            yield _read(keys, DOCS, at, at + n), ends, _read(ids, np.dtype(f"<u{id_bytes}"), int(ends[0]), int(ends[-1]))
            at += n


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of every document in the folder.

    ``start`` counts the ids of all documents before it; ``ids`` is binary, unsigned
    32-bit little-endian integers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            for keys, ends, ids in read_part(path, part["name"], part["documents"], part["id_bytes"]):
                local = ((ends - ends[0]) * IDS.itemsize).astype("<i4")
                held = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(local), pa.py_buffer(ids.astype(IDS))])
                starts = ends.astype("<i8") + part["first_token"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=keys == NO_DOC), pa.array(starts[:-1]), pa.array(np.diff(starts)), held],
                    ["doc_id", "start", "n_tokens", "ids"])

    index = spark.read.parquet(f"{path}/index")
    return (index.repartitionByRange(max(1, index.count()), "part")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))
