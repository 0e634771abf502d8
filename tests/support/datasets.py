"""Dataset builders for end-to-end tests, including a synthetic dataset of dirty edge cases."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.queries.statements import statement
from shelfcast.schemas import BUSINESS_COLUMNS
from shelfcast.sources.dataset import SCHEMAS
from tests.support.files import HEADER, csv_bytes, workbook_bytes
from tests.support.rows import line, text_row


class Dataset:
    """A dataset folder whose Parquet tables are registered as DuckDB views."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self.database = duckdb.connect()
        for name in SCHEMAS:
            table_path = folder / f"{name}.parquet"
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            self.database.execute(f"CREATE VIEW {name} AS FROM '{files}'")

    def table(self, name: str) -> pa.Table:
        """Run one of the package's SQL statements by name and return an Arrow table."""
        return self.database.sql(statement(name)).to_arrow_table()

    def rows(self, name: str) -> list[tuple]:
        return [tuple(row.values()) for row in self.table(name).to_pylist()]

    def frame(self, name: str) -> pd.DataFrame:
        return self.table(name).to_pandas()

    def with_raw_lines(self, lines: pa.Table) -> "Dataset":
        """Return a copy whose DuckDB raw view reads ``lines`` with a constant ``loaded_at``."""
        dataset = Dataset(Path(self.path))
        dataset.database.register("other_lines", lines)
        dataset.database.execute(
            "CREATE OR REPLACE VIEW raw_invoice_lines AS "
            "SELECT *, TIMESTAMP '2025-01-01' AS loaded_at FROM other_lines"
        )
        return dataset


def write_dataset(folder: Path, **tables) -> Dataset:
    """Write each table's rows to Parquet. Omitted tables are written empty."""
    conn = duckdb.connect()
    for name, ddl in SCHEMAS.items():
        conn.execute(
            f"CREATE TABLE {name} ({ddl.replace('timestamp_ntz', 'timestamp')})"
        )
        schema = conn.sql(f"FROM {name}").to_arrow_table().schema
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return Dataset(folder)


def generate_dirty_lines(count: int = 2400, seed: int = 7) -> list[dict]:
    """Generate raw lines with data quality issues. A third are duplicates of a single line."""
    rng = random.Random(seed)
    codes = ["HOT"] * 8 + [
        "A1",
        "A1",
        "a1",
        " A1",
        "B2",
        "B2",
        "C3",
        "É4",
        "\U0001f600",
        "Ａ",
    ]
    codes += [" post ", "M", ""]
    countries = ["Norland"] * 8 + [
        " Norland ",
        "NORLAND",
        "Norland\t",
        "Søland",
        "Søland",
        " ",
    ]
    descriptions = [
        None,
        "",
        "  ",
        "\tTAB",
        " TWO  SPACES ",
        "NO BREAK",
        'A "B",\nC',
        "Ａ",
    ]
    lines = []
    for _ in range(count):
        code = rng.choice(codes)
        is_return = rng.random() < 0.15
        sold_at = datetime(2023, 9, 1) + timedelta(
            days=rng.randrange(480), seconds=rng.choice([0, 9000, 43200, 86399])
        )
        load_date = sold_at.date() + timedelta(rng.choice([-1, 3, 3, 3, 3, 3, 20, 200]))
        load_date += timedelta(-load_date.toordinal() % 7)
        row = line(
            invoice=("C" if is_return else rng.choice(["", "", "", "c", " C"]))
            + f"{sold_at:%j}{rng.randrange(2)}",
            stock_code=code,
            description=(
                rng.choice(descriptions)
                if rng.random() < 0.01
                else f"{code} {sold_at:%Y}"
            ),
            quantity=rng.choice([1, 1, 2, 3, 5, 6, 7, 12, 0, -2, 90])
            * (-1 if is_return else 1),
            invoice_date=sold_at,
            price=rng.choice(
                ["1.0025", "0.995", "2.5", "2.5", "3.3333", "0.005", "0", "-1.005"]
            ),
            customer_id=rng.choice(
                [None, " ", "7", "7.0", " 8.0 ", "9.0", "0", "-1.0"]
            ),
            country=rng.choice(countries),
            source_file=f"{load_date}-{rng.randrange(2)}.csv",
            loaded_at=f"{load_date} 02:30",
        )
        if rng.random() < 0.06:
            row[rng.choice(BUSINESS_COLUMNS)] = None
        lines.append(row)

    lines += [
        line(stock_code="RETURNED", invoice="C9", quantity=-3, description=None),
        line(
            stock_code="LAST DAY",
            invoice_date="2024-12-25 12:00",
            loaded_at="2025-01-05",
        ),
        line(stock_code="RIVALS", description="Ａ"),
        line(stock_code="RIVALS", description="\U0001f600", loaded_at="2024-12-15"),
        line(stock_code="SKIPPED HOUR", invoice_date="2024-03-10 02:30"),
    ]
    for n in range(9):
        lines += [
            line(stock_code=f"K{n * 5 % 9}", description=f"N{i}") for i in (n, n + 1)
        ]
    reload_metadata = {
        "source_file": "again.xlsx",
        "source_sheet": "Old",
        "loaded_at": datetime(2024, 12, 9),
    }
    lines += [row | reload_metadata for row in rng.sample(lines, count // 10)]
    lines += [
        line(stock_code="HOT", source_file=f"{n % 5}.csv")
        for n in range(len(lines) // 2)
    ]
    rng.shuffle(lines)
    return lines


def delivered_lines() -> dict[tuple[int, str, str], list[dict]]:
    """Return the dirty dataset's loadable lines, keyed by delivery ID, file name and sheet."""
    lines = [
        {name: None if row[name] == "" else row[name] for name in BUSINESS_COLUMNS}
        for row in generate_dirty_lines(300, seed=11)
    ]
    return {
        (1, "till 1.csv", "csv"): lines[:150],
        (2, "till 1.csv", "csv"): lines[:150],
        (3, "_100% [new]: a+b.CSV", "csv"): lines[150:250],
        (4, "shop.XLSX", "Web & phone"): lines[250:400],
        (4, "shop.XLSX", "Counter"): lines[390:],
    }


def write_dirty_dataset(folder: Path) -> Dataset:
    lines = generate_dirty_lines()
    return write_dataset(
        folder,
        raw_invoice_lines=[row.values() for row in lines],
        landing_files=_dirty_deliveries(),
        source_rows=[
            (row_id, *row.values())
            for row_id, row in enumerate(_dirty_text_rows(lines))
        ],
        registry_entries=[
            (1, 1, "total_quantity", "", "t", "g", "x", "none", None),
            (4, 1, "Total_Quantity", None, None, "g", "x", "Low", None),
            (2, 1, None, "d", "t", "g", "x", None, None),
            (3, 1, None, "d", "t", "g", "x", "high", None),
            (9, 3, "avg_unit_price", "d", "t", "g", "x", "low", "use"),
            (8, 3, "avg_unit_price", None, "t", "g", "x", "none", None),
            (7, 3, "country", "d", "t", "g", "x", "none", None),
            (6, 3, "gone", "d", "t", "g", "x", "none", None),
            (5, 3, None, "d", "t", "g", "x", "none", None),
        ],
        allowed_countries=[("Norland",), ("Søland",), ("Nowhere",)],
        **_dirty_archive(),
    )


def _dirty_deliveries() -> list[tuple]:
    files, sheets = {}, {}
    for (delivery_id, name, sheet), lines in delivered_lines().items():
        records = [list(row.values()) for row in lines]
        if sheet == "csv":
            files[delivery_id, name] = csv_bytes(records)
        else:
            sheets[sheet] = [HEADER, *records]
            files[delivery_id, name] = workbook_bytes(sheets)
    # Deliberately invalid test deliveries: empty, truncated and unsupported files.
    files |= {
        (5, "empty.csv"): b"",
        (6, "cut.xlsx"): b"PK\x03\x04",
        (7, "notes.txt"): b"hello",
    }
    return [
        (delivery_id, name, datetime(2024, 1, delivery_id), content)
        for (delivery_id, name), content in files.items()
    ]


def _dirty_text_rows(raw_lines: list[dict]) -> list[dict]:
    duplicate_and_new_lines = raw_lines[:40] + generate_dirty_lines(60, seed=3)
    return [
        *(
            text_row(
                **{c: "NA" if row[c] is None else str(row[c]) for c in BUSINESS_COLUMNS}
            )
            for row in duplicate_and_new_lines
        ),
        text_row(
            quantity=" +007 ", price=" -.00005", invoice_date=" 2020-02-29 23:59:59 "
        ),
        text_row(source_file="bad.xlsx", source_sheet="Fine"),
        text_row(
            source_file="bad.xlsx", source_sheet="Broken", quantity="12 pcs", price=" "
        ),
        text_row(
            source_file="worse.csv", invoice_date="2023-02-29 10:00:00", price="1000000"
        ),
    ]


def _dirty_archive() -> dict[str, list[tuple]]:
    rng, start = random.Random(5), date(2022, 5, 1)
    codes = ["A", "A", "a", "B", " post", None]
    dates = [start, start + timedelta(1), None]
    counts = [0, 1, 1, 5, -1, None, 2**31 - 1, 2**31, -(2**31)]
    amounts = [*map(Decimal, ("0", "2.5", "-1", "9999999999.99", "-10000000000")), None]
    flags = [True, False, None]
    times = [datetime(2022, 5, 1), None]
    prices = [*amounts[:3], None]

    def generate_rows(n_rows: int, *column_values) -> list[tuple]:
        rows = [tuple(map(rng.choice, column_values)) for _ in range(n_rows)]
        return rows + rows[:3]

    return {
        "archive_staged_lines": generate_rows(
            40,
            codes,
            codes,
            codes,
            counts[:6],
            times,
            prices,
            counts,
            codes,
            flags,
            flags,
        ),
        "archive_daily_sales": generate_rows(
            60,
            [*codes, "LOST"],
            dates,
            codes,
            counts,
            amounts,
            counts,
            counts,
            amounts,
            counts,
        ),
        "archive_products": generate_rows(12, codes, codes, dates, dates, counts[:6]),
    }
