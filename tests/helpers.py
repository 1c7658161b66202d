import datetime
import decimal
import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    """Rows as a sorted list, so two results compare regardless of order."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, con, sql):
    rel = con.sql(sql)
    want = rel.fetchall()
    got = df.collect()
    assert df.columns == rel.columns
    assert len(got) == len(want)
    assert bag(got) == bag(want)
