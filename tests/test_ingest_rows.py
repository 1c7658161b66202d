"""Line parsers on hand-made lines, the odd ones included: bad lines are set
aside and never raise.  All lines are made up for these tests."""

from loglens.sources import ingest as I


def _lines(spark, values, extra=None):
    rows = [(i, extra or "f", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, value string")


def test_user_log_fits_and_rejects(spark):
    good = "10.0.0.1\t\t\t20260303080359\t/a/Safari/1\t95\t404\tMozilla/5.0 (X11)"
    values = [
        good,
        "10.0.0.1\t20260303080359\t/a\t95\t404\tAgent x",  # one tab
        "",
        "\\N",
        "10.0.0.1   20260303080359 /a 95 404 Agent x",  # spaces for tabs
        "10.0.0.1\t\t\t20260303080359\t/a\t95\t404\tAgentOnly",  # nothing after the token
        "10.0.0.1\t\t\t20260303080359\t/a\t99999999999\t200\tAgent x",  # size above int
        "10.0.0.1\t\t\t20260303080359\t/a\t5\t2000\tAgent x",  # 4-digit code
        None,
    ]
    p = I.parse_user_logs(_lines(spark, values))
    rows = {r["line_id"]: r for r in I.parsed(p, I.LOG_COLUMNS).collect()}
    assert set(rows) == {0, 6}
    assert rows[0]["day"] == 20260303 and rows[0]["size"] == 95 and rows[0]["info"] == "Mozilla/5.0"
    assert rows[0]["request"] == "/a/Safari/1" and rows[0]["response_code"] == 404
    assert rows[6]["size"] is None
    assert I.rejected(p).count() == len(values) - 2


def test_access_log_fields(spark):
    values = [
        '10.1.2.3 - - [12/Mar/2026:17:17:34 +0300] "GET /a?x=1 HTTP/1.1" 200 1949 "http://r/" "Agent 1" extra',
        '10.1.2.3 - - [12/Mar/2026:07:01:00 +0400] "-" 304 - "-" "Agent 2"',
        '10.1.2.3 - - [01/Mxr/2026:15:11:35 +0300] "GET / HTTP/1.1" 200 10 "-" "A"',
        '2001:db8::1 - - [12/Mar/2026:17:17:34 +0300] "GET / HTTP/1.1" 200 10 "-" "A"',
        '10.1.2.3 - - [12/Mar/2026:17:17:34 +0300] "GET / HTTP/1.1" 200',
    ]
    p = I.parse_access_log(_lines(spark, values))
    rows = {r["line_id"]: r for r in I.parsed(p, I.ACCESS_COLUMNS).collect()}
    assert set(rows) == {0, 1, 2}
    r = rows[0]
    assert (r["ip"], r["timestamp"], r["request_type"], r["request_url"]) == (
        "10.1.2.3", "12/Mar/2026:17:17:34", "GET", "/a?x=1")
    assert (r["status"], r["bytes"], r["referer"], r["user_agent"], r["hour"]) == ("200", 1949, "http://r/", "Agent 1", 17)
    assert rows[1]["request_type"] == "-" and rows[1]["request_url"] is None
    assert rows[1]["bytes"] is None and rows[1]["hour"] == 7
    assert rows[2]["hour"] is None


def test_visitors_regions_subnets(spark):
    v = I.parsed(I.parse_visitors(_lines(spark, [
        "10.0.0.1\tSafari\tMale\t39\textra", "10.0.0.2\tEdge\tfemale\tn/a", "10.0.0.3\tEdge\tfemale"])),
        I.USER_COLUMNS).collect()
    assert [(r["ip"], r["sex"], r["age"]) for r in v] == [("10.0.0.1", "Male", 39)]
    g = I.parsed(I.parse_ip_regions(_lines(spark, [
        "10.0.0.1\tOld Town Province  ", "10.0.0.2\t", "10.0.0.3"])), I.REGION_COLUMNS).collect()
    assert [(r["ip"], r["region"]) for r in g] == [("10.0.0.1", "Old Town Province  ")]
    s = I.parsed(I.parse_subnets(_lines(spark, [
        "10.0.0.1\t255.255.256.0", "\t255.0.0.0", "10.0.0.1\t255.0.0.0\tx"])), I.SUBNET_COLUMNS).collect()
    assert [(r["ip"], r["mask"]) for r in s] == [("10.0.0.1", "255.255.256.0")]


def test_articles_strip_and_split(spark):
    rows = [(0, "b", "  12\tHello\tworld 　"), (1, "b", "13\t   "), (2, "b", "no tab"),
            (3, "b", "14\t text")]
    df = spark.createDataFrame(rows, "line_id bigint, batch_file string, value string")
    got = I.parsed(I.parse_articles(df), I.ARTICLE_COLUMNS).collect()
    assert [(r["line_id"], r["article_id"], r["text"]) for r in got] == [
        (0, "12", "Hello\tworld"), (3, "14", " text")]


def test_ingest_regex_custom_layout(spark):
    df = _lines(spark, ["a 12 x", "b 7", "c zz", None])
    out = I.ingest_regex(df, r"^(\S+) (\d+)(?: (\S+))?$", [("k", "string"), ("n", "int"), ("t", "string"),
                                                          ("extra", "double")], keep=["line_id"])
    rows = {r["line_id"]: r for r in I.parsed(out, ["line_id", "k", "n", "t", "extra"]).collect()}
    assert (rows[0]["k"], rows[0]["n"], rows[0]["t"], rows[0]["extra"]) == ("a", 12, "x", None)
    assert rows[1]["t"] in (None, "") and set(rows) == {0, 1}
    assert I.rejected(out).count() == 2


def test_import_csv_skips_bad_lines_and_export_round_trips(spark, tmp_path):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    from loglens.sources.sinks import export_delimited
    from loglens.sources.tables import import_csv, read_delimited

    path = tmp_path / "videos.csv"
    path.write_text("tag,year\nmusic,2012\nart,notayear\nspace,2011\n")
    schema = StructType([StructField("tag", StringType()), StructField("year", IntegerType())])
    imported = import_csv(spark, str(path), schema, str(tmp_path / "imported"))
    got = sorted(tuple(r) for r in imported.collect())
    assert got == [("music", 2012), ("space", 2011)]
    assert imported.count() == 2
    assert sorted(r["tag"] for r in imported.select("tag").collect()) == ["music", "space"]
    out = str(tmp_path / "out")
    df = spark.createDataFrame([("a b", 1), ("c", None)], "tag string, year int")
    export_delimited(df, out)
    back = read_delimited(spark, out, "tag string, year string").collect()
    assert sorted(tuple(r) for r in back) == [("a b", "1"), ("c", "\\N")]
    export_delimited(df, out, sep=",", header=True)
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert lines[0] == "tag,year" and sorted(lines[1:]) == ["a b,1", "c,\\N"]


def test_write_ingest_keeps_other_days_and_quarantines(spark, tmp_path):
    from loglens.sources.sinks import partition_values
    from loglens.sources.tables import read_lines

    # Made-up log lines for the test; the third one does not fit the layout.
    lines = [
        "10.0.0.1\t\t\t20260301000000\t/a\t1\t200\tAgent x",
        "10.0.0.2\t\t\t20260302000000\t/b\t2\t404\tAgent y",
        "broken line",
    ]
    path = str(tmp_path / "logs")
    I.write_ingest(I.parse_user_logs(_lines(spark, lines, "day1")), path, I.LOG_COLUMNS, ("day",))
    again = ["10.0.0.9\t\t\t20260302120000\t/c\t3\t500\tAgent z", "", "other broken line"]
    I.write_ingest(I.parse_user_logs(_lines(spark, again, "day2")), path, I.LOG_COLUMNS, ("day",))
    table = I.read_ingested(spark, path, I.LOG_COLUMNS)
    assert table.columns == I.LOG_COLUMNS
    assert sorted((r["day"], r["ip"]) for r in table.collect()) == [(20260301, "10.0.0.1"), (20260302, "10.0.0.9")]
    assert sorted(r[0] for r in partition_values(spark, f"{path}/kind=parsed", "day").collect()) == [20260301, 20260302]
    text_dir = tmp_path / "text"
    text_dir.mkdir()
    (text_dir / "a.txt").write_text("x\ny\n")
    assert [r[0] for r in read_lines(spark, str(text_dir)).collect()] == ["x", "y"]
    q = I.read_quarantine(spark, path).collect()
    assert sorted(tuple(r) for r in q) == [(1, "day2", ""), (2, "day1", "broken line"), (2, "day2", "other broken line")]


def test_masks_are_read_as_written_and_days_are_listed(spark, tmp_path):
    from loglens.plans import ingest, sampling

    # Made-up lines: masks that look like numbers, and ids with a carriage return.
    rows = [(i, f"10.0.0.{i}\t{mask}") for i, mask in enumerate(["024", "24", "16", "255.255.255.0"])]
    spark.createDataFrame(rows, "line_id bigint, value string").write.parquet(str(tmp_path / "subnet_lines.parquet"))
    table = ingest.ingest_subnets(spark, str(tmp_path), str(tmp_path / "subnets"))
    assert sorted(r["mask"] for r in table.collect()) == ["024", "16", "24", "255.255.255.0"]
    lines = _lines(spark, [f"10.0.0.1\t\t\t2026030{d}000000\t/a\t1\t200\tAgent x" for d in (1, 2)])
    lines.write.parquet(str(tmp_path / "user_log_lines.parquet"))
    ingest.ingest_user_logs(spark, str(tmp_path), str(tmp_path / "logs"))
    assert ingest.written_days(spark, str(tmp_path / "logs")) == ["20260301", "20260302"]
    ids = [(i, f"a\rb{i}") for i in range(6)]
    spark.createDataFrame(ids, "line_id bigint, value string").write.parquet(str(tmp_path / "id_lines.parquet"))
    groups = sampling.random_groups(spark, str(tmp_path)).collect()
    assert sorted(x for g in groups for x in g["ids"].split(",")) == [v for _, v in ids]


def test_access_lines_fit_with_and_without_a_nul(spark):
    # Made-up lines: the same ones with a NUL in the ignored tail, and a line break inside the agent.
    good = '10.1.2.3 - - [12/Mar/2026:17:17:34 +0300] "GET / HTTP/1.1" 200 10 "-" "A"'
    broken = good[:-2] + 'x\ny"'
    values = [good, good + "\ntail", good + "\0", broken, broken + "\0"]
    fits = {r.line_id: r.fits for r in I.parse_access_log(_lines(spark, values)).select("line_id", "fits").collect()}
    assert fits == {0: True, 1: True, 2: True, 3: False, 4: False}


def test_csv_with_quotes_and_line_breaks(spark, tmp_path):
    from loglens.sources.tables import import_csv

    (tmp_path / "in.csv").write_text('id,title\n1,"say ""yes"""\n2,"two\nlines"\nx,bad\n3,plain\n')
    rows = import_csv(spark, str(tmp_path / "in.csv"), _csv_schema(), str(tmp_path / "out")).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 'say "yes"'), (2, "two\nlines"), (3, "plain")]


def _csv_schema():
    from pyspark.sql.types import StructType

    return StructType.fromDDL("id int, title string")
