"""Schema definitions for the shop's inputs and its two fact tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TEXT_LENGTH = 255
MONEY_TYPE = "decimal(10,2)"

# The shop's product categories and click actions.
CATEGORIES = ("electronics", "books", "clothing", "home goods", "sports")
ACTIONS = VIEW, ADD_TO_CART, CHECKOUT = ("view_item", "add_to_cart", "checkout")

# The fields of a JSON click message, and the columns they are parsed into. The raw timestamp is a string or a number.
CLICK_FIELDS = {
    "eventid": "string",
    "userid": "string",
    "url": "string",
    "timestamp": "variant",
    "action": "string",
}
CLICK_COLUMNS = {
    "eventid": "string",
    "userid": "string",
    "url": "string",
    "event_timestamp": "timestamp",
    "action": "string",
}

MESSAGE_COLUMNS = {
    "message_id": "bigint",
    "received_at": "timestamp",
    "payload": "binary",
}

# Schemas of the three exports after parsing and before cleaning.
USER_COLUMNS = {"user_id": "string", "signup_date": "string", "country": "string"}
PRODUCT_COLUMNS = {"product_id": "string", "category": "string", "price": "double"}
ORDER_COLUMNS = {
    "order_id": "string",
    "user_id": "string",
    "product_id": "string",
    "quantity": "int",
    "total_amount": "double",
}
SHOP_COLUMNS = (USER_COLUMNS, PRODUCT_COLUMNS, ORDER_COLUMNS)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from column names and types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class CsvLayout:
    """Layout of a daily CSV export: the file name and an ordered mapping of header names to types."""

    file_name: str
    fields: Mapping[str, str]

    @property
    def header(self) -> str:
        return ",".join(self.fields)


USERS_CSV = CsvLayout(
    "Users.csv", {"user id": "string", "signup_date": "timestamp", "country": "string"}
)
PRODUCTS_CSV = CsvLayout(
    "Products.csv", {"product id": "string", "category": "string", "price": "double"}
)
ORDERS_CSV = CsvLayout(
    "Orders.csv",
    {
        "order id": "string",
        "user id": "string",
        "product id": "string",
        "quantity": "int",
        "total_amount": "double",
    },
)
CSV_LAYOUTS = (USERS_CSV, PRODUCTS_CSV, ORDERS_CSV)


@dataclass(frozen=True)
class Partitioning:
    """The partition column of a file table and the SQL expression that computes it.

    A key must never move between partitions, since an upsert looks for it only in the incoming row's partition.
    """

    column: str
    expression: str

    @classmethod
    def by_column(cls, column: str) -> "Partitioning":
        return cls(column, column)

    @classmethod
    def by_day(cls, time_column: str) -> "Partitioning":
        return cls("day", f"date_format({time_column}, 'yyyy-MM-dd')")

    @classmethod
    def by_hour(cls, time_column: str) -> "Partitioning":
        return cls("hour", f"date_format({time_column}, 'yyyy-MM-dd-HH')")


@dataclass(frozen=True)
class TableSpec:
    """A table definition: ordered columns, primary key, partitioning and maximum string length.

    The same definition drives pre-load validation, casts, DDL and upserts.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    text_limit: int | None = None

    def project(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name, in schema order, and cast them to their declared types."""
        return df.selectExpr(
            *[
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            ]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_columns = [
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in self.columns.items()
        ]
        return spark.range(1).select(*null_columns).filter("false")

    def as_log(self, **extra_columns: str) -> "TableSpec":
        """Return the spec of this table's change log, which has no key and stores each row's batch ID in `refresh_no`."""
        return replace(
            self,
            name=f"{self.name}_log",
            columns={**extra_columns, **self.columns, "refresh_no": "bigint"},
            key=(),
            partitioning=Partitioning.by_column("refresh_no"),
        )

    def as_history(self) -> "TableSpec":
        """Return the spec of a history table that holds one full snapshot of this table per date."""
        return replace(
            self,
            name=f"{self.name}_history",
            columns={"snapshot_date": "date", **self.columns},
            key=("snapshot_date", *self.key) if self.key else (),
            partitioning=Partitioning.by_column("snapshot_date"),
        )


FACT_ORDERS = TableSpec(
    "fact_orders",
    {
        "order_id": "string",
        "user_id": "string",
        "product_id": "string",
        "quantity": "int",
        "total_amount": MONEY_TYPE,
        "signup_date": "timestamp",
        "country": "string",
        "category": "string",
        "product_price": MONEY_TYPE,
    },
    key=("order_id",),
    text_limit=MAX_TEXT_LENGTH,
)

# A file upsert rewrites every affected partition. Hourly partitions keep rewrites small when refreshing every minute.
FACT_PAGE_VIEWS = TableSpec(
    "fact_page_views",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "url": "string",
        "view_count": "bigint",
    },
    key=("window_start", "url"),
    partitioning=Partitioning.by_hour("window_start"),
    text_limit=MAX_TEXT_LENGTH,
)

# The same fact table with fewer, larger partitions, for a copy that only batch jobs write.
FACT_PAGE_VIEWS_BY_DAY = replace(
    FACT_PAGE_VIEWS, partitioning=Partitioning.by_day("window_start")
)
