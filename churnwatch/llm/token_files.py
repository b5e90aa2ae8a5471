"""Token-id files: all documents' ids in key order, Huffman-coded in blocks that decode independently.

``write_token_files`` makes three tables in a folder:

* ``code``   one row per id that occurs: id, count, bits (its code length; the codes follow from the lengths)
* ``parts``  one row per part of the key order: part, first (ids in all parts before it)
* ``blocks`` part, block, start (ids before it in its part), keys and counts of its documents, the coded bits,
  and the bit offset of every 256th id

A block holds whole documents, about 64 Ki ids; a longer document has a block of its own.  Texts are encoded once:
the ids wait compressed in a table while their counts are summed over all documents.

Defined cases: a null text counts as empty and keeps only the end id; rows that repeat a key are kept, one behind
the other; null keys come first; an empty table gives empty files and reads back empty.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.llm import huffman
from churnwatch.llm.bpe import PieceCoder
from churnwatch.llm.tables import written
from churnwatch.llm.text_arrays import list_column, slices

BLOCK_IDS = 1 << 16


@lru_cache(2)
def _coder(content: bytes) -> PieceCoder:
    """The tokenizer applied to distinct pieces: its own split would cut texts at the same places."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    return PieceCoder(lambda pieces: [
        e.ids for e in tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in pieces], add_special_tokens=False)])


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _packed_ids(docs: DataFrame, tokenizer: str, end_id: int, key: str, text: str) -> DataFrame:
    with open(tokenizer, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, squeeze = _coder(content.value), zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for first, last, data, bounds in slices(batch.column(1)):
                ids, counts = coder.ids(data, bounds)
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
                packed = [squeeze.compress(x.astype("<u4" if len(x) and x.max() > 0xFFFF else "<u2").tobytes())
                          for x in np.split(ids, ends[:-1])]
                wide = [bool(len(x) and x.max() > 0xFFFF) for x in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(packed, pa.binary()), pa.array(wide)],
                                                 ["key", "packed", "wide"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("packed", T.BinaryType()), T.StructField("wide", T.BooleanType())])
    return written(docs.select(key, text).mapInArrow(run, schema), "token-ids")


def _unpacked(packed: pa.Array, wide: pa.Array) -> Iterator[np.ndarray]:
    loose = zstandard.ZstdDecompressor()
    for p, w in zip(packed, wide):
        yield np.frombuffer(loose.decompress(p.as_buffer()), "<u4" if w.as_py() else "<u2")


def _count_ids(packed: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _unpacked(batch.column(0), batch.column(1)):
                own = np.bincount(ids, minlength=len(total))
                own[:len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["id", "count"])

    return packed.select("packed", "wide").mapInArrow(run, "id int, count long").groupBy("id").agg(F.sum("count").alias("count"))


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts, each with ``end_id`` behind it, into a new ``folder``."""
    spark = docs.sparkSession
    packed = _packed_ids(docs, tokenizer, end_id, key, text)
    counted = _count_ids(packed).toPandas()  # a row per id of the vocabulary at most
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["count"]
    lengths = huffman.code_lengths(counts)
    ids = np.flatnonzero(lengths)
    code = pa.table({"id": ids.astype(np.int32), "count": counts[ids], "bits": lengths[ids].astype(np.int32)})
    spark.createDataFrame(code, "id int, count long, bits int").coalesce(1).write.parquet(f"{folder}/code")
    shared = spark.sparkContext.broadcast((huffman.canonical(lengths), lengths))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, bits = shared.value
        part, state = TaskContext.get().partitionId(), {"block": 0, "start": 0}
        keys, waiting, size = [], [], 0

        def block() -> pa.RecordBatch:
            payload, offsets = huffman.pack(np.concatenate(waiting), codes, bits)
            row = [part, state["block"], state["start"], keys[:], [len(x) for x in waiting], payload, offsets.tolist()]
            state["block"] += 1
            state["start"] += size
            keys.clear()
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, arrow)], names)

        for batch in batches:
            for k, own in zip(batch.column(0), _unpacked(batch.column(1), batch.column(2))):
                if waiting and size + len(own) > BLOCK_IDS:
                    yield block()
                    size = 0
                keys.append(k.as_py())
                waiting.append(own)
                size += len(own)
        if waiting:
            yield block()

    names = ["part", "block", "start", "keys", "counts", "payload", "offsets"]
    kind = packed.schema["key"].dataType
    long = T.LongType()
    schema = T.StructType([T.StructField(n, t) for n, t in zip(names, [
        T.IntegerType(), T.IntegerType(), long, T.ArrayType(kind), T.ArrayType(long), T.BinaryType(), T.ArrayType(long)])])
    from pyspark.sql.pandas.types import to_arrow_type

    arrow = [to_arrow_type(f.dataType) for f in schema]
    packed.orderBy("key").mapInArrow(run, schema).write.parquet(f"{folder}/blocks")
    sizes = (spark.read.parquet(f"{folder}/blocks").groupBy("part")
             .agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("ids")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per partition
    sizes.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first")).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """One row per document: its key, start (ids of all documents before it), n_tokens and its ids as
    little-endian unsigned 32-bit integers."""
    code = spark.read.parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.uint8)
    lengths[code["id"]] = code["bits"]
    shared = spark.sparkContext.broadcast((huffman.decoding_table(lengths), lengths))
    blocks = spark.read.parquet(f"{folder}/blocks")
    placed = (blocks.join(F.broadcast(spark.read.parquet(f"{folder}/parts")), "part")
              .select((F.col("first") + F.col("start")).alias("start"), "keys", "counts", "payload", "offsets"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bits = shared.value
        for batch in batches:
            for first in range(0, len(batch), 16):
                rows = batch.slice(first, 16)
                counts = [c.values.to_numpy() for c in rows.column("counts")]
                found = huffman.unpack([(p.as_py(), o.values.to_numpy(), int(c.sum())) for p, o, c in
                                        zip(rows.column("payload"), rows.column("offsets"), counts)], table, bits)
                for start, keys, own, ids in zip(rows.column("start"), rows.column("keys"), counts, found):
                    ends = np.cumsum(own)
                    raw = [x.astype("<u4").tobytes() for x in np.split(ids, ends[:-1])]
                    yield pa.RecordBatch.from_arrays(
                        [keys.values, pa.array(start.as_py() + ends - own), pa.array(own), pa.array(raw, pa.binary())],
                        [key, "start", "n_tokens", "ids"])

    kind = blocks.schema["keys"].dataType.elementType
    return placed.mapInArrow(run, T.StructType([T.StructField(key, kind), T.StructField("start", T.LongType()),
                                                T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]))
