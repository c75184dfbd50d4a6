"""Compare a Spark result with DuckDB SQL over small tables given as rows."""

import duckdb
import pandas as pd


def same_rows(df, sql, **tables):
    con = duckdb.connect()
    for name, frame in tables.items():
        con.register(name, frame.toPandas())
    found = con.execute(sql)
    names = [c[0] for c in found.description]
    plain = lambda v: None if v is None or v is pd.NA or v != v else v
    want = sorted((tuple(map(plain, row)) for row in found.fetchall()), key=repr)
    got = sorted((tuple(map(plain, row)) for row in df.select(*names).collect()), key=repr)
    assert got == want
