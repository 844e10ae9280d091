"""Token ids of a corpus as flat binary files that training jobs map into memory.

A store is a folder with three files for each partition of documents: ``.bin`` with
the ids one after the other as unsigned integers, ``.idx`` with the 64-bit offsets
at which documents begin, one more at the end, and ``.doc`` with their 64-bit ids.
Files follow each other in the order of document ids; the number of ids in the
files before gives each file's base.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.encoding import Encoder
from shelfwatch.llm.words import groups
from shelfwatch.session import cut_lineage


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_token_files(docs: DataFrame, folder: str, encoder: Callable[[], Encoder], end_id: int, dtype: str = "<u2",
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts in ascending order of ids, write them to ``folder``, and return the list of files.

    ``folder`` must be one that all executors share. Every attempt of a task writes
    files of its own name, and only those of the successful attempt are listed as
    (part, file, documents, tokens, base). Null and empty texts are just the end
    id. Rows without an id come first; repeated ids are all written.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, total, count = encoder(), 0, 0
        system, path = _open(folder)
        system.create_dir(path)
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        with (system.open_output_stream(f"{path}/{name}.bin") as ids_out,
              system.open_output_stream(f"{path}/{name}.idx") as offsets_out,
              system.open_output_stream(f"{path}/{name}.doc") as docs_out):
            offsets_out.write(np.zeros(1, "<u8").tobytes())
            for batch in batches:
                for rows in groups(batch, 1):
                    ids, at = encode(rows.column(1))
                    ids_out.write(np.insert(ids, at[1:], end_id).astype(dtype).tobytes())
                    offsets_out.write((total + at[1:] + np.arange(1, len(at))).astype("<u8").tobytes())
                    docs_out.write(rows.column(0).fill_null(-1).to_numpy().astype("<i8").tobytes())
                    total, count = total + len(ids) + rows.num_rows, count + rows.num_rows
        if count:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name], "documents": [count], "tokens": [total]})

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    files = cut_lineage(ordered.mapInArrow(run, "part int, file string, documents long, tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, files: DataFrame, folder: str, dtype: str = "<u2") -> DataFrame:
    """Read listed files back as (doc_id, start, n_tokens, ids), with ids as little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before. Local files are mapped into
    memory, so only the pages in use take any.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)

        def load(name: str, kind: str) -> np.ndarray:
            if isinstance(system, fs.LocalFileSystem):
                return np.memmap(f"{path}/{name}", kind, "r")
            return np.frombuffer(system.open_input_file(f"{path}/{name}").read(), kind)

        for batch in batches:
            for name, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids, at, docs = load(f"{name}.bin", dtype), load(f"{name}.idx", "<u8").astype(np.int64), load(f"{name}.doc", "<i8")
                row = 0
                while row < len(docs):
                    stop = max(row + 1, int(np.searchsorted(at, at[row] + 1_000_000, "right")) - 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[row:stop]), pa.array(base + at[row:stop]), pa.array(np.diff(at[row:stop + 1])),
                         pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(at[row:stop], at[row + 1:stop + 1])],
                                  pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                    row = stop

    spread = files.select("file", "base").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
