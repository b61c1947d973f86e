import datetime
import decimal

import duckdb


def _value(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    """Rows as sorted tuples, floats rounded, so result sets compare in any order."""
    return sorted((tuple(_value(v) for v in r) for r in rows),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def duckdb_rows(sql: str, tables_dir: str):
    """Run DuckDB SQL with the three raw tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("receipts", "receipt_items", "receipt_changes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def rows_of(df):
    return [tuple(r) for r in df.collect()]
