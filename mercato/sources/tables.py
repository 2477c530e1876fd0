"""Table names, declared schemas and readers for the shop and catalog data.

The shop schema mirrors a four-table retail database: customers, products,
orders and order lines. Each table's rules (key, required columns, text
lengths, value checks, references, defaults) live in a ``TableSpec`` so that the
integrity jobs and the loaders share one description.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOP_CUSTOMERS = "shop_customers"
SHOP_PRODUCTS = "shop_products"
SHOP_ORDERS = "shop_orders"
SHOP_ORDER_ITEMS = "shop_order_items"
ORDER_REQUESTS = "order_requests"
ORDER_REQUEST_ITEMS = "order_request_items"
CUSTOMER_SIGNUPS = "customer_signups"
CATALOG_LISTINGS = "catalog_listings"

# The four statuses the orders table allows; a new order starts as Pending.
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")

MONEY = T.DecimalType(10, 2)
ORDER_MONEY = T.DecimalType(12, 2)
PERCENT = T.DecimalType(5, 2)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("is_premium", T.BooleanType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("stock_qty", T.IntegerType()),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", ORDER_MONEY),
    ]
)

ORDER_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("discount_pct", PERCENT),
    ]
)

ORDER_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("total_amount", ORDER_MONEY),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("initial_price", T.DoubleType()),
        T.StructField("final_price", T.StringType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ratings_count", T.LongType()),
        T.StructField("amount_of_stars", T.StringType()),
        T.StructField("seller_name", T.StringType()),
        T.StructField("seller_information", T.StringType()),
        T.StructField("what_customers_said", T.StringType()),
        T.StructField("videos", T.StringType()),
        T.StructField("variations", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """Declared rules of one shop table.

    ``checks`` maps a column to a SQL predicate that must not be false (NULL
    passes, as in SQL); ``references`` maps a column to the (table, column) it
    points at.
    """

    name: str
    schema: T.StructType
    key: str
    nullable: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    checks: dict[str, str] = field(default_factory=dict)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    unique_ci: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]


def shop_specs() -> dict[str, TableSpec]:
    """The rules of the four shop tables, keyed by source table name."""
    return {
        SHOP_CUSTOMERS: TableSpec(
            name=SHOP_CUSTOMERS,
            schema=CUSTOMERS_SCHEMA,
            key="customer_id",
            nullable=("is_premium",),
            max_length={"first_name": 50, "last_name": 50, "email": 100, "city": 50, "state": 50},
            defaults={"is_premium": False},
            unique_ci=("email",),
        ),
        SHOP_PRODUCTS: TableSpec(
            name=SHOP_PRODUCTS,
            schema=PRODUCTS_SCHEMA,
            key="product_id",
            max_length={"product_name": 100, "category": 50, "brand": 50},
            checks={"unit_price": "unit_price > 0", "stock_qty": "stock_qty >= 0"},
            defaults={"stock_qty": 0},
        ),
        SHOP_ORDERS: TableSpec(
            name=SHOP_ORDERS,
            schema=ORDERS_SCHEMA,
            key="order_id",
            max_length={"status": 20},
            checks={
                "total_amount": "total_amount >= 0",
                "status": "status IN (" + ", ".join(f"'{s}'" for s in ORDER_STATUSES) + ")",
            },
            references={"customer_id": (SHOP_CUSTOMERS, "customer_id")},
            defaults={"status": "Pending"},
        ),
        SHOP_ORDER_ITEMS: TableSpec(
            name=SHOP_ORDER_ITEMS,
            schema=ORDER_ITEMS_SCHEMA,
            key="item_id",
            nullable=("discount_pct",),
            checks={
                "quantity": "quantity > 0",
                "unit_price": "unit_price > 0",
                "discount_pct": "discount_pct BETWEEN 0 AND 100",
            },
            references={
                "order_id": (SHOP_ORDERS, "order_id"),
                "product_id": (SHOP_PRODUCTS, "product_id"),
            },
            defaults={"discount_pct": 0},
        ),
    }


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_files(base_dir: str, name: str) -> str:
    """A pattern for the files of a table, for file streams: it fits a table of one file and a folder of files."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(table_path(base_dir, name))


def unique_rows(df: DataFrame) -> DataFrame:
    """One row of each group of identical rows (NULL equals NULL).

    Grouping on every column keeps the aggregation hash-based with a map-side
    combine even when rows hold text, and a key repeated by a large share of
    rows collapses on each task before the shuffle.
    """
    return df.dropDuplicates()


def shop_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A shop table with repeated rows removed."""
    return unique_rows(read_table(spark, base_dir, name))


def read_if_written(spark: SparkSession, path: str | None, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``; empty if there is no path or nothing has been written there yet."""
    if path:
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
    return spark.createDataFrame([], schema)
