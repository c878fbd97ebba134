"""Parsing landed lines as they arrive, exactly once.

Each micro-batch parses its lines with the fixed feed schemas; good sensor
records, good vehicle records and quarantined bad lines go to three tables,
each written per batch id so that a replayed batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.sources import landing
from fleetlake.streaming.common import EPOCH, read_epochs, run_available, write_epoch

SENSOR_OUT = ["request_id", "page", "line_no", "vehicle_id", "timestamp", "sensor_value"]
VEHICLE_OUT = ["request_id", "page", "line_no", "vehicle_id", "vehicle_name", "vehicle_type"]


def stream_parse_lines(lines: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Parse a stream of landed lines into ``good_sensor``, ``good_vehicles``
    and ``quarantine`` tables below ``root``; returns the good sensor rows."""
    spark = lines.sparkSession

    def batch(df: DataFrame, epoch_id: int) -> None:
        sensor = landing.parse_sensor_lines(df)
        vehicles = landing.parse_vehicle_lines(df)
        write_epoch(sensor.where(~F.col("corrupt")).select(*SENSOR_OUT), f"{root}/good_sensor", epoch_id)
        write_epoch(vehicles.where(~F.col("corrupt")).select(*VEHICLE_OUT), f"{root}/good_vehicles", epoch_id)
        write_epoch(landing.quarantine(sensor, "sensor").unionByName(landing.quarantine(vehicles, "vehicles")),
                    f"{root}/quarantine", epoch_id)

    run_available(lines.writeStream.foreachBatch(batch), checkpoint)
    schema = landing.parse_sensor_lines(spark.createDataFrame([], lines.schema)).select(*SENSOR_OUT).schema
    out = read_epochs(spark, f"{root}/good_sensor", schema)
    if out is None:
        return spark.createDataFrame([], schema)
    return out.drop(EPOCH)
