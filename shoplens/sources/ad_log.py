"""The ad-click topic: raw records, parsing into typed clicks, and rejects.

A record is ``<epoch ms> <area> <city> <user id> <ad id>``. Parsing uses only
column expressions, so the same functions serve a static table and a stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplens import schemas
from shoplens.sources.tables import read_table

POSITION = ["topic_partition", "log_offset"]

# Largest epoch-millisecond magnitude whose microseconds still fit in a bigint.
_MAX_EPOCH_MS = 9223372036854775


def read_ad_records(spark: SparkSession, name_or_path: str) -> DataFrame:
    """The topic as a table: one row per (partition, offset). Rows repeating a
    position are replayed reads of the same record, identical in every column, so
    dropping repeated rows collapses them (a hash aggregation, no sort)."""
    return read_table(spark, name_or_path, schemas.AD_RECORDS).distinct()


def read_ad_stream(
    spark: SparkSession,
    source: str = "kafka",
    options: dict[str, str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Subscribe to the ad-click records as a stream of raw text with position and
    arrival time.

    ``source="kafka"`` reads topic ``ads_log`` (override with ``subscribe``) from the
    latest offset, as a live job does; each Kafka position is delivered once. Any other
    ``source`` is a file format read from ``path`` in the record schema, earliest file
    first; there :func:`deliver_once` drops repeated positions. Restarts resume from the
    query checkpoint.
    """
    opts = dict(options or {})
    if source == "kafka":
        opts.setdefault("subscribe", "ads_log")
        opts.setdefault("startingOffsets", "latest")
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            F.col("partition").cast("int").alias("topic_partition"),
            F.col("offset").cast("long").alias("log_offset"),
            F.col("timestamp").alias("arrival_time"),
            F.col("value").cast("string").alias("value"),
        )
    if _is_file(spark, path):
        # A table stored as one file: watch its folder for that file name only.
        folder, _, name = path.rstrip("/").rpartition("/")
        opts.setdefault("pathGlobFilter", name)
        path = folder
    stream = spark.readStream.schema(schemas.AD_RECORDS).options(**opts).format(source).load(path)
    return stream.select([F.col(f.name).cast(f.dataType) for f in schemas.AD_RECORDS.fields]).transform(deliver_once)


#: Positions of one topic partition that share an entry of the stream's memory.
POSITION_BLOCK = 1 << 20


def deliver_once(stream: DataFrame) -> DataFrame:
    """Each record position of a stream once, however late a repeat of it arrives.

    What was seen is kept as ranges of offsets, per partition and block of ``POSITION_BLOCK``
    offsets. A topic's offsets have no gaps, so a block ends up as one range: the memory grows
    by a few numbers per million records, and a busy partition is spread over many tasks."""
    block = F.shiftright("log_offset", POSITION_BLOCK.bit_length() - 1)
    return stream.withColumn("block", block).groupBy("topic_partition", "block").applyInPandasWithState(
        _unseen, stream.schema, "starts array<long>, stops array<long>", "append", GroupStateTimeout.NoTimeout
    )


def _unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows whose offset lies in no range seen so far; the ranges grow by them."""
    starts, stops = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for frame in frames:
        frame = frame.drop_duplicates("log_offset")
        offsets = frame["log_offset"].to_numpy(np.int64)
        at = np.searchsorted(starts, offsets, "right") - 1
        seen = (at >= 0) & (offsets < stops[at]) if len(starts) else np.zeros(len(offsets), bool)
        starts, stops = _joined(np.append(starts, offsets[~seen]), np.append(stops, offsets[~seen] + 1))
        if not seen.all():
            yield frame[~seen].drop(columns="block")
    state.update((starts.tolist(), stops.tolist()))


def _joined(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges that do not overlap, in order, with neighbours made one."""
    order = np.argsort(starts)
    starts, stops = starts[order], stops[order]
    apart = starts[1:] != stops[:-1]
    return starts[np.append(True, apart)] if len(starts) else starts, stops[np.append(apart, True)] if len(stops) else stops


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def _fields(records: DataFrame) -> Column:
    return F.split(records["value"], " ", -1)


def _epoch_ms(fields: Column) -> Column:
    first = F.get(fields, 0)
    return F.when(first.rlike("^[0-9]+$"), first.try_cast("bigint"))


def _parses(fields: Column) -> Column:
    ms = _epoch_ms(fields)
    return (F.size(fields) >= 5) & ms.isNotNull() & (ms <= F.lit(_MAX_EPOCH_MS))


def parse_ad_log(records: DataFrame) -> DataFrame:
    """Typed clicks from raw records: split at every single space (U+0020), keep
    records with at least five fields whose first is digits that fit a bigint.
    Fields two to five pass unchanged; later fields are ignored."""
    fields = _fields(records)
    ok = records.where(_parses(fields))
    f = _fields(ok)
    return ok.select(
        "topic_partition",
        "log_offset",
        "arrival_time",
        F.timestamp_millis(_epoch_ms(f)).alias("ts"),
        F.get(f, 1).alias("area"),
        F.get(f, 2).alias("city"),
        F.get(f, 3).alias("user_id"),
        F.get(f, 4).alias("ad_id"),
    )


def reject_ad_records(records: DataFrame) -> DataFrame:
    """Records that do not parse, with their raw text, for a quarantine table.
    Together with :func:`parse_ad_log` they hold every record exactly once."""
    fields = _fields(records)
    return records.where(~_parses(fields)).select("topic_partition", "log_offset", "arrival_time", "value")


def floor_div(a: Column, b: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    return F.call_function("div", a - F.call_function("pmod", a, F.lit(b)), F.lit(b))


def ad_batch(arrival_time: Column | str = "arrival_time", batch_ms: int = 3000) -> Column:
    """Arrival slot of a record: ``floor(epoch ms / batch_ms)``, the micro-batch it
    belongs to in the real-time job."""
    col = F.col(arrival_time) if isinstance(arrival_time, str) else arrival_time
    return floor_div(F.unix_millis(col), batch_ms)
