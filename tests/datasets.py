"""Small test datasets. All names, contact details and corrupt records are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unicodedata import normalize

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.plans.defaults import ANCHOR_PRODUCT, FORECAST_PRODUCT
from tallyhouse.sources.erp_schema import ANALYSIS_TABLES, ERP_SCHEMA
from tallyhouse.sources.parquet import get_table_ddl, table_path
from tallyhouse.sources.schema import Field, Table

ALL_TABLES = (*ANALYSIS_TABLES, "order_changes", "export_files", "export_records")

Row = dict[str, object]
CsvFiles = Mapping[str, Sequence[str]]

_PLACEHOLDERS = {
    "integer": 1,
    "decimal": Decimal(0),
    "text": "x",
    "boolean": True,
    "date": date(2024, 1, 1),
    "timestamp": datetime(2024, 1, 1),
}


def write_data(data_dir: Path, **tables: Iterable[Row]) -> str:
    """Write all tables to a data directory as Parquet. Omitted tables are written empty."""
    for name in ALL_TABLES:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def add_file(data_dir: Path | str, table_name: str, rows: Iterable[Row]) -> None:
    """Append a Parquet file to a table, filling missing non-nullable columns with placeholders."""
    schema_name = "orders" if table_name == "order_changes" else table_name
    fields = (
        ERP_SCHEMA[schema_name].fields if schema_name in ERP_SCHEMA.table_names else ()
    )
    defaults = {
        field.name: _PLACEHOLDERS[field.family]
        for field in fields
        if not field.nullable
    }
    schema = to_arrow_schema(StructType.fromDDL(get_table_ddl(table_name)))
    path = Path(table_path(str(data_dir), table_name))
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist([defaults | row for row in rows], schema)
    pq.write_table(arrow_table, path / f"part-{len(list(path.iterdir())):03d}.parquet")


def table(columns: str, *rows: tuple) -> list[Row]:
    """Build row dicts from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def build_export_tables(**exports: CsvFiles) -> dict[str, list[Row]]:
    """Build export_files and export_records from CSV files, each given as [header, *records]."""
    files, records = [], []
    for export_name, csv_files in exports.items():
        for file_name, (header, *texts) in csv_files.items():
            files.append((len(files) + 1, export_name, file_name, header))
            records += [
                (len(records) + n, len(files), text) for n, text in enumerate(texts, 1)
            ]
    return {
        "export_files": table("file_id export_name file_name header_text", *files),
        "export_records": table("record_id file_id record_text", *records),
    }


def write_csv_folder(folder: Path, files: CsvFiles, line_sep: str = "\n") -> str:
    for name, lines in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + line_sep for line in lines).encode())
    return str(folder)


def make_valid_export(rows: int = 6) -> dict[str, list[str]]:
    """Generate a CSV export of every ERP table that passes all validation rules."""
    return {
        table_def.file_name: [
            ",".join(table_def.column_names),
            *(
                ",".join(_make_valid_fields(table_def, row_id))
                for row_id in range(1, rows + 1)
            ),
        ]
        for table_def in ERP_SCHEMA
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[Row]]:
    """Generate tables with key skew, ties, nulls, duplicates, cycles, orphans and corrupt rows."""
    rng = random.Random(seed)
    orders = [_make_order(rng, order_id) for order_id in range(-3, 900)]
    order_items = [_make_order_item(rng, item_id) for item_id in range(1, 3000)]
    exports = build_export_tables(
        baseline=make_valid_export(25) | _make_undeclared_files(rng),
        followup=_make_corrupt_export(rng) | _make_undeclared_files(rng),
        bare={"notes.txt": ["nothing here"]},
    )
    exports["export_records"].append(
        {"record_id": -1, "file_id": 999, "record_text": "1,2"}
    )
    return {
        **_make_catalog_tables(rng),
        "customers": [_make_customer(rng, customer_id) for customer_id in range(0, 55)],
        "orders": orders,
        "order_items": order_items,
        "payments": _with_duplicates(
            rng, [_make_payment(rng, n, orders) for n in range(1200)]
        ),
        **_make_return_tables(rng),
        "order_changes": _with_duplicates(
            rng, [_make_order_change(rng, n) for n in range(-5, 700)]
        ),
        **exports,
    }


def _random_skewed_id(rng: random.Random, hot_key: int, low: int, high: int) -> int:
    """Return hot_key with probability 1/3, otherwise a uniform random id in [low, high]."""
    return hot_key if rng.random() < 1 / 3 else rng.randint(low, high)


def _maybe_null(rng: random.Random, value: object, null_rate: float = 0.1) -> object:
    return None if rng.random() < null_rate else value


def _random_amount(rng: random.Random) -> Decimal:
    return (
        Decimal(rng.choice([0, -505, 1, 1000, 1000, 2005, 3333, rng.randint(1, 9000)]))
        / 100
    )


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp from 2023 to 2026, occasionally in or near Chile's DST gap."""
    if rng.random() < 0.1:
        return datetime(2025, 9, 7) + timedelta(minutes=30 * rng.randint(-3, 3))
    offset = timedelta(hours=12 * rng.randrange(2000), seconds=-rng.randrange(2))
    return datetime(2023, 9, 1) + offset


def _with_duplicates(rng: random.Random, rows: list[Row]) -> list[Row]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _make_catalog_tables(rng: random.Random) -> dict[str, list[Row]]:
    # A nine-level chain, a self-reference, a three-node cycle with descendants, and an orphan.
    parent_ids = [None, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 13, 11, 13, 14, 99, 16, None]
    category_names = [
        "Peças",
        "peças",
        "Peças ",
        "Ａnchor",
        "\U0001d400nchor",
        "Rope",
        "Sail",
    ]
    product_names = [
        ANCHOR_PRODUCT,
        FORECAST_PRODUCT,
        normalize("NFD", FORECAST_PRODUCT),
    ] * 2
    product_names += [
        f"{rng.choice(['Oar', 'Jib', 'Buoy'])} {n % 23}" for n in range(74)
    ]
    return {
        "categories": [
            {
                "id": category_id,
                "name": rng.choice(category_names),
                "parent_category_id": parent_id,
            }
            for category_id, parent_id in enumerate(parent_ids, 1)
        ],
        "products": [
            {
                "id": product_id,
                "name": name,
                "description": _maybe_null(
                    rng, " ".join(rng.sample(["red", "long", "teak", "2"], 2))
                ),
                "brand_id": rng.randint(1, 6),
                "category_id": rng.randint(1, 20),
            }
            for product_id, name in enumerate(product_names, 1)
        ],
        "product_variants": [
            {
                "id": variant_id,
                "product_id": variant_id if variant_id <= 60 else rng.randint(-2, 70),
                "sale_price": abs(_random_amount(rng)),
                "cost_price": abs(_random_amount(rng)),
            }
            for variant_id in range(1, 100)
        ],
    }


def _make_customer(rng: random.Random, customer_id: int) -> Row:
    def random_identifier() -> str:
        return rng.choice(["{}", "0{}", "{}-", " ({})", "n/a"]).format(
            rng.randint(1, 90)
        )

    email_template = rng.choice(["u{}@example.test", " U{}@EXAMPLE.test ", " ", "{}"])
    return {
        "id": customer_id,
        "legal_name": rng.choice(["Ação Ltda", ' Clube "Azul"', "Same Name"]),
        "tax_id": random_identifier(),
        "phone": _maybe_null(rng, random_identifier(), 0.3),
        "email": _maybe_null(rng, email_template.format(rng.randint(1, 60))),
    }


def _make_order(rng: random.Random, order_id: int) -> Row:
    placed_at = _random_timestamp(rng)
    subtotal = _random_amount(rng)
    discount = Decimal(rng.choice([0, 0, 1]))
    created_at = placed_at + timedelta(
        seconds=rng.choice([0, 0, -1, 86400, 86401, 86400 * 200])
    )
    return {
        "id": order_id,
        "channel": rng.choice(
            ["pos", "pos", "ecommerce", "ecommerce", "POS", "pos ", ""]
        ),
        "customer_id": _maybe_null(rng, _random_skewed_id(rng, 7, -1, 120)),
        "salesperson_id": _maybe_null(rng, 1, 0.5),
        "location_id": _random_skewed_id(rng, 1, 1, 5),
        "status": rng.choice(
            ["paid", "paid", "confirmed", "cancelled", "Cancelled", "draft"]
        ),
        "subtotal": subtotal,
        "discount_amount": discount,
        "total": _maybe_null(
            rng, (subtotal - discount) * rng.choice([1, 1, 1, 1, 1, 10, -10])
        ),
        "placed_at": _maybe_null(rng, placed_at),
        "created_at": created_at,
        "updated_at": _random_version_timestamp(rng),
    }


def _random_version_timestamp(rng: random.Random) -> datetime:
    return datetime(2025, 9, rng.randint(5, 9)) + timedelta(
        minutes=30 * rng.randrange(12)
    )


def _make_order_item(rng: random.Random, item_id: int) -> Row:
    quantity = rng.choice([1, 1, 1, 2, 3, 7, 0, -1])
    price = abs(_random_amount(rng))
    return {
        "id": item_id,
        "order_id": _random_skewed_id(rng, 5, -5, 920),
        "product_variant_id": _random_skewed_id(rng, 9, 1, rng.choice([8, 30, 105])),
        "quantity": quantity,
        "unit_price": price,
        "line_total": quantity * price + rng.choice([0] * 9 + [Decimal("0.01")]),
    }


def _make_payment(rng: random.Random, payment_id: int, orders: list[Row]) -> Row:
    order = orders[_random_skewed_id(rng, 11, 0, len(orders) - 1)]
    delay = timedelta(seconds=rng.choice([-1, 0, 3600, 168 * 3600, 168 * 3600 + 1]))
    return {
        "id": payment_id,
        "order_id": rng.choice([order["id"]] * 9 + [5000]),
        "amount": rng.choice([order["total"] or Decimal(0), _random_amount(rng)]),
        "status": rng.choice(["paid", "paid", "paid", "Paid", "failed"]),
        "paid_at": _maybe_null(
            rng, (order["placed_at"] or _random_timestamp(rng)) + delay
        ),
    }


def _make_return_tables(rng: random.Random) -> dict[str, list[Row]]:
    return {
        "returns": [
            {
                "id": return_id,
                "order_id": _random_skewed_id(rng, 5, 1, 950),
                "customer_id": rng.randint(1, 70),
                "total_refund_amount": abs(_random_amount(rng)),
            }
            for return_id in range(1, 200)
        ],
        "return_items": [
            {
                "id": item_id,
                "return_id": _random_skewed_id(rng, 3, 1, 220),
                "order_item_id": _random_skewed_id(rng, 8, 1, 3200),
                "quantity": Decimal(rng.choice(["1", "2", "0.5", "0.333", "0"])),
                "exchange_variant_id": _maybe_null(rng, rng.randint(1, 120), 0.7),
                "unit_refund_amount": abs(_random_amount(rng)),
            }
            for item_id in range(1, 300)
        ],
    }


def _make_order_change(rng: random.Random, change_id: int) -> Row:
    order = _make_order(rng, _random_skewed_id(rng, 850, 700, 950))
    change_type = rng.choice(["update", "update", "insert", "delete", "Delete"])
    cdc_metadata = {
        "change_id": change_id,
        "change_type": change_type,
        "received_at": _random_timestamp(rng),
    }
    return {"order_id": order.pop("id"), **cdc_metadata, **order}


# Valid and invalid CSV field values for each type family.
_EDGE_CASE_FIELDS = {
    "integer": [
        *(
            "007",
            " 3",
            "\t4\xa0",
            '"5"',
            "-0",
            "99",
            "2147483647",
            "2147483648",
            "+1",
            "1.0",
        ),
        *("9223372036854775807", "9223372036854775808", "0" * 30 + "2", "٣", '"1\n"'),
    ],
    "decimal": [
        *(
            "2",
            "2.000",
            " 1.005 ",
            "-1.005",
            "9999.994",
            "9999.995",
            "9999.9995",
            "999999.995",
        ),
        *('"12,5"', ".5", "5.", "1e3", "NaN", "0" * 40 + ".5", "9" * 45),
    ],
    "boolean": ["TRUE", " False ", '"true"', "t", "1", "yes"],
    "date": [
        "2024-02-29",
        "2023-02-29",
        "2025-13-45",
        "2025-04-31",
        "2025",
        "0000-01-01",
    ],
    "timestamp": [
        *(
            "2024-02-29T23:59:59",
            " 2025-09-07 00:30:00",
            "2024-01-01",
            "2024-01-01 24:00:00",
        ),
        *("2024-01-01 23:59:60", "2024-06-31 00:00:00", "2024-01-01 10:00:00.5"),
    ],
    "text": [
        *(
            '"a,b"',
            '"say ""hi"""',
            '"two\nlines"',
            " lead",
            "back\\",
            "\U0001f6a4" * 10,
        ),
        *("é" * 11, "x" * 200, '"' + 'long, ""text""\n' * 3000 + '"'),
    ],
}


def _make_valid_fields(table_def: Table, row_id: int) -> list[str]:
    def make_valid_value(field: Field) -> str:
        if field.references == table_def.name:
            return str(row_id - 1 or "")
        if field.nullable and row_id % 4 == 0:
            return ""
        if field.name == "reference_table":
            return ["orders", "Orders", "stock_levels", "returns", "coupons"][
                row_id % 5
            ]
        if field.name == "data_type":
            return ["number", "boolean", "text"][row_id % 3]
        return {
            "integer": f"{row_id:03d}" if row_id % 5 == 0 else str(row_id),
            "decimal": f"{row_id}.25" if row_id % 2 else str(row_id),
            "boolean": "TRUE" if row_id % 2 else "false",
            "date": f"2024-02-{row_id % 29 + 1:02d}",
            "timestamp": f"2024-{row_id % 3 + 1:02d}-29 08:00:00",
            "text": [" ação", '"a,""b""\nc"', "007.5", '""', " True"][row_id % 5],
        }[field.family]

    return [make_valid_value(field) for field in table_def.fields]


def _make_corrupt_export(rng: random.Random) -> dict[str, list[str]]:
    files = {}
    for table_def in ERP_SCHEMA:
        header, records = table_def.column_names, []
        for row_id in [*range(2, 28), *rng.choices(range(2, 28), k=50)]:
            fields = _make_valid_fields(table_def, row_id)
            if len(records) > 26:
                index = rng.randrange(len(fields))
                fields[index] = rng.choice(
                    [*_EDGE_CASE_FIELDS[table_def.fields[index].family], "", '""', " "]
                )
                fields = rng.choice(
                    [fields] * 9 + [fields[:-1], [*fields, "more"], [""]]
                )
            records.append(",".join(fields))
        files[table_def.file_name] = [",".join(header), *records]
    files["brands.csv"][0] = "id,country,name,name,created_at,new column"
    files["stock_levels.csv"][0] = "product_variant_id,place,quantity_on_hand"
    files["fiscal_invoices.csv"][1:] = []
    files["Addresses.csv"] = files.pop("addresses.csv")
    return files


def _make_undeclared_files(rng: random.Random) -> dict[str, list[str]]:
    values = [
        value for family_values in _EDGE_CASE_FIELDS.values() for value in family_values
    ]
    header = ",".join(f"c{i}" for i in range(len(values)))
    fk_columns = "box_id,old_box_id,buyer_id,main_buyer_id,product_variant_id,my_order_item_id,Order_id"
    return {
        "one of each.CSV": [header, ",".join(values)],
        "mixtures.csv": [
            header,
            *(",".join(rng.choices(values[:25], k=40)) for _ in range(2)),
        ],
        "empty.csv": ['id,"Total, net",sku_cost,notes,'],
        "boxes.csv": [
            "label,id,reception_date",
            "a,1,2024-01-01",
            "b, 2",
            "c,007",
            "d,1",
            "",
        ],
        "box.csv": ["id", "3"],
        "main_buyers.csv": ["name", "nobody"],
        "links.csv": [
            f"{fk_columns},tax_id,_id",
            *(",".join([str(n)] * 9) for n in (1, 2, 7, 7, "")),
        ],
        "old/orders.csv": ["id,total", "1,2"],
        "readme.txt": ["Export notes", "not a table"],
    }


def count_written_rows(warehouse_dir: Path) -> int:
    """Count the rows in all Parquet data files of a warehouse, including superseded files."""
    files = (warehouse_dir / "data").rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)
