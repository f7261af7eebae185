"""Daily case counts per state and onset date, maintained from the notification extract
read as a stream.

For each notification the stream keeps the load that currently counts (the greatest by load
time, extract file, filled cells and a text key of all cells, as in the batch jobs) with the
state, date and outcome it contributes. This is an ordinary streaming aggregate, so Spark
holds the state in its checkpoint and each micro-batch touches only the notifications that it
brings. A restart resumes from the last finished batch and never counts twice. The counts are
one aggregate over that state, so a late or corrected load moves its notification from the old
day to the new one. No Python runs in the tasks.

The state lies in Spark's RocksDB state store, so it may be larger than the executors' memory.
Each micro-batch takes many files up to a size in bytes, since it costs a round of commits in
every part of the state, however few rows it brings.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.places import municipality_code_lookup, municipality_dims
from ..plans.cases import CASE_RECORDS_SQL, case_date, code, filled_cells, tie_key
from ..sources.storage import exists, output_root
from ..sources.tables import SCHEMAS, read_table

SOURCE_GLOB = "case_notifications*.parquet"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: What is kept of a load: its rank, greatest first, then what it contributes.
STATE_COLUMNS = ["loaded_at", "extract_file", "filled", "tie", "state_name", "date", "died", "counted"]


def located_stream(spark: SparkSession, data_dir: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """The extract as a stream, each row dated and located (stream-static broadcast joins).
    Extract files or folders named ``case_notifications*.parquet`` in ``data_dir`` are taken in
    arrival order, about ``max_bytes_per_trigger`` per micro-batch; a file landing later is a later batch."""
    stream = (
        spark.readStream.schema(SCHEMAS["case_notifications"])
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(f"{data_dir.rstrip('/')}/{SOURCE_GLOB}")
    )
    places = read_table(spark, data_dir, "places")
    lookup = municipality_code_lookup(places)
    names = municipality_dims(places).select("place_code", "state_name")
    rows = stream.select(
        "nu_notific", "loaded_at", "extract_file", filled_cells().cast("long").alias("filled"), tie_key().alias("tie"),
        case_date(stream).alias("date"),
        code("co_mun_res").alias("_code"), F.when(code("evolucao") == "2", 1).otherwise(0).cast("long").alias("died"),
    )
    rows = rows.join(lookup, rows["_code"] == lookup["code_text"], "left").join(names, "place_code", "left")
    return rows.select(
        "nu_notific", "loaded_at", "extract_file", "filled", "tie", "state_name", "date", "died",
        (F.col("date").isNotNull() & F.col("place_code").isNotNull()).alias("counted"),
    )


def current_loads(stream: DataFrame) -> DataFrame:
    """The greatest-ranked load per notification. Repeats and older loads change nothing."""
    return stream.groupBy("nu_notific").agg(F.max(F.struct(*STATE_COLUMNS)).alias("load"))


def day_counts(loads: DataFrame) -> DataFrame:
    """Cases and deaths per (state, date) of the loads that are dated and located."""
    return loads.filter(F.col("counted")).groupBy("state_name", "date").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("died").alias("deaths")
    )


def stream_daily_case_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Run the stream over everything available, then return the counts per (state, date)."""
    # Progress lies under a key of the state's layout, so a changed layout starts afresh
    # instead of resuming from state it cannot read.
    layout = hashlib.sha1(",".join(["max", *STATE_COLUMNS]).encode()).hexdigest()[:8]
    checkpoint = checkpoint or f"{output_root(spark, data_dir, out_dir)}/stream_case_counts/{layout}/checkpoint"
    given = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # the query keeps what is set when it starts
    try:
        query = (
            current_loads(located_stream(spark, data_dir)).writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
    finally:
        spark.conf.set(STATE_STORE, given)
    query.awaitTermination()
    if not exists(spark, f"{checkpoint}/commits/0"):  # no extract has arrived yet
        return spark.createDataFrame([], "state_name string, date date, cases bigint, deaths bigint")
    state = spark.read.format("statestore").load(checkpoint)
    return day_counts(state.select("value.max.*"))


# DuckDB statement of the final counts over the raw tables (registered under their names).
STREAM_DAILY_CASE_COUNTS_SQL = "WITH " + CASE_RECORDS_SQL + r"""
SELECT p.state_name, c.date, count(*) AS cases, count(*) FILTER (WHERE trim(c.evolucao) = '2') AS deaths
FROM stored_cases c JOIN places p ON p.place_code = c.place_code GROUP BY ALL
"""
