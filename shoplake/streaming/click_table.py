"""A flat table of all clicks that supports producer schema evolution.

Each job version writes its own set of columns. Upgrades only add columns and reuse the checkpoint, so they resume
where the previous version stopped without rewriting its files. Spark's file sink commits each micro-batch exactly
once. Payloads that are not JSON objects are quarantined as raw bytes in a partition of the same table.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake import storage
from shoplake.functions.json_text import (
    json_integer,
    json_string,
    json_type,
    parse_json_map,
)
from shoplake.functions.text import fullmatch
from shoplake.operators.clicks import parse_clicks
from shoplake.schemas import CLICK_COLUMNS, to_ddl
from shoplake.streaming.feeds import Feed, Schedule

_KEPT, _QUARANTINED = "kept", "quarantined"


def _cast_if_json_type(value: Column, expected_type: str, target_type: str) -> Column:
    return F.when(json_type(value) == expected_type, value.try_cast(target_type))


def _original_columns(members: Column) -> dict[str, Column]:
    def extract_string(name: str) -> Column:
        return F.coalesce(
            json_string(members[name]),
            F.when(fullmatch(F.col(name), r"-?\d++"), F.col(name)),
        )

    return {
        name: extract_string(name) if dtype == "string" else F.col(name)
        for name, dtype in CLICK_COLUMNS.items()
    }


def _device_and_consent_columns(members: Column) -> dict[str, Column]:
    tags = F.transform(
        _cast_if_json_type(members["tags"], "array", "array<variant>"), json_string
    )
    return {
        **_original_columns(members),
        "schema_version": json_integer(members["schema_version"]).try_cast("int"),
        "device_kind": json_string(
            F.try_variant_get(members["device"], "$.kind", "variant")
        ),
        "tags": F.when(F.forall(tags, F.isnotnull), F.array_join(tags, ",")),
        "consent": _cast_if_json_type(members["consent"], "boolean", "boolean"),
        "scroll": _cast_if_json_type(members["scroll"], "number", "double"),
    }


# Column expressions for each job version. Values that are missing or have the wrong JSON type become null.
JOB_VERSIONS: dict[int, Callable[[Column], dict[str, Column]]] = {
    1: _original_columns,
    2: _device_and_consent_columns,
}


@dataclass(frozen=True)
class ClickTable:
    """A click table at `path`, partitioned by arrival date, with each version's schema in `<path>/_schemas`."""

    spark: SparkSession
    path: str

    def start(
        self, messages: DataFrame, schedule: Schedule, version: int = max(JOB_VERSIONS)
    ) -> Feed:
        """Start a job version. Raise ValueError if it would drop an existing column or change its type."""
        is_object = F.col("is_object")
        members = F.when(is_object, parse_json_map(F.col("payload").cast("string")))
        parsed_df = parse_clicks(messages).withColumn("members", members)
        output_df = parsed_df.select(
            "message_id",
            F.lit(version).alias("job_version"),
            *[
                column.alias(name)
                for name, column in JOB_VERSIONS[version](F.col("members")).items()
            ],
            F.when(~is_object, F.col("payload")).alias("payload"),
            F.when(is_object, _KEPT).otherwise(_QUARANTINED).alias("status"),
            F.to_date("received_at").alias("day"),
        )
        stored_columns = {
            (field.name, field.dataType.simpleString())
            for schema in self.schemas().values()
            for field in schema
        }
        if missing_columns := stored_columns - set(output_df.dtypes):
            raise ValueError(
                f"Version {version} lacks stored columns of {self.path}: {sorted(missing_columns)}"
            )
        if version not in self.schemas():
            storage.write_line(
                self.spark,
                f"{self.path}/_schemas/{version}",
                to_ddl(dict(output_df.dtypes)),
            )
        writer = (
            output_df.writeStream.format("parquet")
            .partitionBy("status", "day")
            .option("path", self.path)
        )
        return Feed(self.spark, "click_table", writer, schedule)

    def schemas(self) -> dict[int, StructType]:
        """Return the recorded schema of every job version that has run."""
        schema_dir = f"{self.path}/_schemas"
        ddls = {
            name: storage.first_line(self.spark, f"{schema_dir}/{name}")
            for name in self._versions(schema_dir)
        }
        return {int(name): StructType.fromDDL(ddl) for name, ddl in ddls.items() if ddl}

    def read(self) -> DataFrame:
        """Read clicks from all versions with the latest schema. Columns added later are null in older rows."""
        return self._partition(_KEPT).drop("payload", "status", "day")

    def read_quarantined(self) -> DataFrame:
        """Read (message_id, payload) for messages whose payload is not a JSON object."""
        return self._partition(_QUARANTINED).select("message_id", "payload")

    def _versions(self, schema_dir: str) -> list[str]:
        return [
            name
            for name in storage.list_folder(self.spark, schema_dir)
            if name.isdecimal()
        ]

    def _partition(self, status: str) -> DataFrame:
        _, latest_schema = max(self.schemas().items())
        return (
            self.spark.read.schema(latest_schema)
            .parquet(storage.escape_glob(self.path))
            .filter(F.col("status") == status)
        )
