"""Row factories and table writers for tests. All people, emails and reviews are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopwright.schema import Dataset, Feed
from shopwright.shop import (
    FEEDS,
    LISTING_RECORDS,
    LISTINGS,
    MONEY_TYPE,
    PERCENT_TYPE,
    SHOP_TABLES,
)

DATASETS = {
    table.name: table for table in (*SHOP_TABLES, *FEEDS, LISTINGS, LISTING_RECORDS)
}
CSV_HEADER = ",".join(LISTINGS.columns)
START_TIME = datetime(2025, 4, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY_TYPE: pa.decimal128(18, 2),
    PERCENT_TYPE: pa.decimal128(5, 2),
}


def write_rows(path: Path, table: Dataset, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file. Missing values default to null, or to false for omission flags."""
    flag_defaults = (
        dict.fromkeys(table.omitted.values(), False) if isinstance(table, Feed) else {}
    )
    rows = [{**flag_defaults, **row} for row in rows]
    columns = {}
    for field in table.fields:
        values = [row.get(field.name) for row in rows]
        if field.type in (MONEY_TYPE, PERCENT_TYPE):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[field.name] = pa.array(values, _ARROW_TYPES[field.type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write every table to `folder`, leaving unspecified tables empty."""
    for name, table in DATASETS.items():
        write_rows(
            folder / f"{name}.parquet" / "part-0.parquet",
            table,
            rows_by_table.pop(name, ()),
        )
    assert not rows_by_table, f"unknown tables {list(rows_by_table)}"
    return str(folder)


def append_rows(folder: str | Path, table: Dataset, rows: Iterable[Mapping]) -> None:
    """Append rows to a table as a new part file."""
    table_dir = Path(folder) / f"{table.name}.parquet"
    write_rows(
        table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet", table, rows
    )


def read_rows(folder: str | Path, table: Dataset) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table.name}.parquet").to_pylist()


def make_customer(customer_id: int | None, **overrides: object) -> dict:
    return {
        "customer_id": customer_id,
        "first_name": f"First{customer_id}",
        "last_name": "Last",
        "email": f"c{customer_id}@shop.example",
        "city": "Town",
        "state": "Goa",
        "join_date": date(2024, 1, 1),
        "is_premium": False,
        **overrides,
    }


def make_product(product_id: int | None, **overrides: object) -> dict:
    return {
        "product_id": product_id,
        "product_name": f"Product {product_id}",
        "category": "Toys",
        "brand": "Brand",
        "unit_price": 100,
        "stock_qty": 10,
        **overrides,
    }


def make_order(
    order_id: int | None, customer_id: int | None = 1, **overrides: object
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": date(2024, 8, 1),
        "status": "Delivered",
        "total_amount": 100,
        **overrides,
    }


def make_order_item(
    item_id: int | None, order_id: int | None, product_id: int | None, **overrides
) -> dict:
    return {
        "item_id": item_id,
        "order_id": order_id,
        "product_id": product_id,
        "quantity": 1,
        "unit_price": 100,
        "discount_pct": 0,
        **overrides,
    }


def make_request(request_id: int, row: Mapping, **overrides: object) -> dict:
    """Wrap a row as a request. By default, timestamps increase with the request ID."""
    timestamp = START_TIME + timedelta(minutes=request_id)
    return {
        "request_id": request_id,
        "sent_at": timestamp,
        "received_at": timestamp,
        **row,
        **overrides,
    }


def make_csv_records(
    file_name: str, file_date: date, *texts: str, header: str = CSV_HEADER
) -> list[dict]:
    """Return the raw records of one CSV file, starting with its header."""
    return [
        {
            "file_name": file_name,
            "file_date": file_date,
            "record_no": record_no,
            "record_text": text,
        }
        for record_no, text in enumerate([header, *texts])
    ]


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow so that evaluating it does not start Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
