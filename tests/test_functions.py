"""Address functions and tokenizers on hand-made values."""

from pyspark.sql import functions as F

from loglens.functions import ipv4
from loglens.functions.text import ascii_tokens, space_tokens, whitespace_tokens, word_tokens
from loglens.operators.text import proper_nouns


def test_address_functions(spark):
    rows = [("192.168.1.130", "255.255.255.128"), ("010.1.2.3", "255.0.255.0"), ("10.1.2", "255.0.0.0"),
            ("10.1.2.300", "255.0.0.0"), ("10.1.2.3", "255.255.256.0"), ("", "255.0.0.0"), ("::1", "255.0.0.0"),
            (None, None)]
    df = spark.createDataFrame(rows, "ip string, mask string")
    got = df.select(
        ipv4.network_address("ip", "mask").alias("n"), ipv4.octet_sum("ip").alias("s"),
        ipv4.first_octet("ip").alias("f"), ipv4.ip_number("ip").alias("x"),
    ).collect()
    assert tuple(got[0]) == ("192.168.1.128", 491, 192, 3232235906)
    assert tuple(got[1]) == ("10.0.2.0", 16, 10, 167838211)
    for r in got[2:4] + got[5:]:
        assert tuple(r) == (None, None, None, None)
    assert got[4]["n"] is None and got[4]["s"] == 16


def test_tokenizers(spark):
    df = spark.createDataFrame([("Don't  stop Ünïcode-42 café_x",)], "t string")
    r = df.select(
        whitespace_tokens("t").alias("w"), space_tokens("t").alias("s"),
        word_tokens("t").alias("u"), ascii_tokens("t").alias("a"),
    ).first()
    assert r["w"] == ["Don't", "stop", "Ünïcode-42", "café_x"]
    assert r["s"] == ["Don't", "", "stop Ünïcode-42", "café_x"]
    assert r["u"] == ["Don", "t", "stop", "Ünïcode", "42", "café_x"]
    assert r["a"] == ["dont", "stop", "ncode", "cafx"]


def test_proper_nouns(spark):
    df = spark.createDataFrame([("Anna met Борис and McDonald, X, Ab2 Éric Éric",)], "value string")
    got = {r["word"]: r["count"] for r in proper_nouns(df).collect()}
    assert got == {"Anna": 1, "Борис": 1, "Éric": 2}


def test_empty_line_gives_one_space_token(spark):
    df = spark.createDataFrame([("",)], "t string")
    assert df.select(F.size(space_tokens("t"))).first()[0] == 1


def test_token_count_tokenizers(spark):
    from loglens.operators.text import token_count

    df = spark.createDataFrame([("Don't stop, don't",)], "value string")
    assert {r["word"]: r["count"] for r in token_count(df, "word").collect()} == {"Don": 1, "t": 2, "stop": 1, "don": 1}
    assert {r["word"]: r["count"] for r in token_count(df, "ascii").collect()} == {"dont": 2, "stop": 1}


def test_empty_inputs_give_empty_or_zero_reports(spark):
    from loglens.operators import network, text, weblogs

    subnets = spark.createDataFrame([], "line_id bigint, ip string, mask string")
    assert [tuple(r) for r in network.mask_summary(subnets).collect()] == [(0, 0, None)]
    lines = spark.createDataFrame([], "line_id bigint, value string")
    assert text.word_count(lines).count() == 0
    logs = spark.createDataFrame([], "line_id bigint, ip string, day int, request string, size int, "
                                     "response_code int, info string")
    users = spark.createDataFrame([], "line_id bigint, ip string, browser string, sex string, age int")
    assert weblogs.status_by_sex(logs, users).count() == 0
    assert weblogs.browser_popularity(logs).count() == 0


def test_sum_by_key_combines_hot_keys(spark):
    from loglens.operators.weblogs import sum_by_key

    df = spark.createDataFrame([("a", 1)] * 500 + [("b", 2), ("a", None)], "k string, v int").repartition(4)
    got = {r["k"]: r["total"] for r in sum_by_key(df, ["k"], "v", "total").collect()}
    assert got == {"a": 500, "b": 2}
    plan = sum_by_key(df, ["k"], "v")._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan


def test_preview_overall_and_per_group(spark):
    from loglens.operators.weblogs import preview

    df = spark.createDataFrame([(i, i % 3) for i in range(20)], "id int, g int")
    assert [r["id"] for r in preview(df, 4, order=["id"]).collect()] == [0, 1, 2, 3]
    per = preview(df, 2, per=["g"], order=["id"]).collect()
    assert sorted((r["g"], r["id"]) for r in per) == [(0, 0), (0, 3), (1, 1), (1, 4), (2, 2), (2, 5)]
