"""What the corpus operators share: staged tables, and Arrow batches of whole texts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the cluster's shared checkpoint folder, removed when the session ends."""
    path = f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return path


def staged(df: DataFrame, name: str, options: dict | None = None) -> DataFrame:
    """``df`` written once as Parquet, with the writer's ``options``, to the shared folder and read back.

    This cuts the lineage: a lost executor costs no more than rereading a file, and an
    expensive step that several later steps read runs once.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def possible_members(rows: DataFrame, ids: DataFrame, most_bits: int = 1 << 27) -> DataFrame:
    """``rows`` with a column ``possible``: true where doc_id is in ``ids``, and for few others.

    What ``ids`` are is told by a bit map of their hashes, so ``rows`` are not shuffled.  It has 16
    bits for each id; beyond ``most_bits`` it stops growing and lets more of the others through.
    ``ids`` is read twice and should be a written table.
    """
    bits = min(most_bits, 64 << max(0, ids.count() // 4).bit_length())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    bit = F.expr(f"shiftleft(1L, cast(pmod(pmod(xxhash64(doc_id), {bits}L), 64) as int))")
    words = ids.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False)) & F.col("doc_id").isNotNull()
    return (rows.withColumn("word", F.shiftright(place, 6)).join(F.broadcast(words), "word", "left")
            .select(*rows.columns, found.alias("possible")))


def whole_text(column: str = "text") -> Column:
    """The text as UTF-8 bytes; a missing text is an empty one."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def column_values(batch: pa.RecordBatch, name: str) -> list:
    return batch.column(batch.schema.get_field_index(name)).to_pylist()


def record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows gathered into Arrow batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.record_batch([pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)


def byte_ranks(vocabulary: dict[str, int], special: list[str], word_end: str = "") -> dict[bytes, int]:
    """The bytes of every piece of a byte-level vocabulary and its rank; a line end stands for ``word_end``.

    Such vocabularies write printable bytes as they are and all others as characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def as_bytes(piece: str) -> bytes:
        ends_word = bool(word_end) and piece.endswith(word_end)
        return bytes(map(letters.__getitem__, piece.removesuffix(word_end))) + b"\n" * ends_word

    return {as_bytes(piece): rank for piece, rank in vocabulary.items() if piece not in special}
