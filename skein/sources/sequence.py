"""Binary key/value files (Hadoop SequenceFiles) for handing pairs between job stages.

Each pair is stored as two ``BytesWritable`` values holding fixed-width big-endian integers or
doubles, one per declared type: ``int`` (4 bytes), ``bigint`` (8 bytes), ``double`` (8 bytes).
Packing checks the range, so a value that does not fit its declared type fails the write with an
error instead of wrapping.  Reading decodes with the declared schema and checks the widths.
"""

from __future__ import annotations

import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_FORMATS = {"int": ">i", "bigint": ">q", "double": ">d"}
_BYTES = "org.apache.hadoop.io.BytesWritable"
_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"


def _kinds(schema: StructType | str) -> list[tuple[str, str]]:
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    kinds = [(f.name, f.dataType.simpleString()) for f in st.fields]
    if len(kinds) != 2:
        raise ValueError("a key/value schema has exactly two fields")
    for name, kind in kinds:
        if kind not in _FORMATS:
            raise ValueError(f"field {name}: type {kind} cannot be stored; use int, bigint or double")
    return kinds


def write_pairs(df: DataFrame, path: str, schema: StructType | str) -> None:
    """Write the two columns of ``df`` as key/value pairs typed by ``schema``."""
    (kname, kkind), (vname, vkind) = _kinds(schema)
    kfmt, vfmt = _FORMATS[kkind], _FORMATS[vkind]

    def pack(rows):
        kp, vp = struct.Struct(kfmt).pack, struct.Struct(vfmt).pack
        for k, v in rows:
            if k is None or v is None:
                raise ValueError("key/value files cannot hold NULL")
            try:
                yield bytearray(kp(k)), bytearray(vp(v))
            except struct.error as err:
                raise ValueError(f"pair ({k}, {v}) does not fit ({kkind}, {vkind}): {err}") from err

    pairs = df.select(kname, vname).rdd.map(tuple).mapPartitions(pack)
    pairs.saveAsNewAPIHadoopFile(path, _OUTPUT_FORMAT, keyClass=_BYTES, valueClass=_BYTES)


def read_pairs(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read key/value files written by ``write_pairs`` back into a typed DataFrame."""
    (kname, kkind), (vname, vkind) = _kinds(schema)
    kfmt, vfmt = _FORMATS[kkind], _FORMATS[vkind]

    def unpack(pairs):
        ku, vu = struct.Struct(kfmt), struct.Struct(vfmt)
        for k, v in pairs:
            if len(k) != ku.size or len(v) != vu.size:
                raise ValueError(f"stored pair does not have the widths of ({kkind}, {vkind})")
            yield ku.unpack(bytes(k))[0], vu.unpack(bytes(v))[0]

    rdd = spark.sparkContext.sequenceFile(path, _BYTES, _BYTES).mapPartitions(unpack)
    return spark.createDataFrame(rdd, f"{kname} {kkind}, {vname} {vkind}")
