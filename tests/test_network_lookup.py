"""Narrowest containing networks against a comparison with every network."""

import random

import pytest

from loglens.operators import network as N


def number(quad):
    a, b, c, d = map(int, quad.split("."))
    return a << 24 | b << 16 | c << 8 | d


@pytest.mark.parametrize("at_once", [64, 3])
def test_networks_equal_a_brute_force_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(N, "MASKS_AT_ONCE", at_once)
    draw = random.Random(at_once)
    masks = [2**32 - 2**k for k in range(0, 33, 3)] + [number("255.0.255.0"), number("0.0.0.255"), number("255.0.0.1")]
    networks = {(draw.getrandbits(32) & m, m) for m in masks[:-1] for _ in range(12) if m} | {(number("10.0.0.0"), masks[3])}
    addresses = [draw.getrandbits(32) for _ in range(300)]
    addresses += [n | draw.getrandbits(32) & ~m & 0xFFFFFFFF for n, m in networks for _ in range(4)]
    expected = {}
    for a in set(addresses):
        around = [(bin(m).count("1"), m, n) for n, m in networks if a & m == n]
        if around:
            _, m, n = max(around)
            expected[a] = (n, m)
    found = N.containing_networks(spark.createDataFrame([(a,) for a in addresses], "address bigint"),
                                  spark.createDataFrame([*networks, *networks], "network bigint, mask bigint"))
    assert {r.address: (r.network, r.mask) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_the_default_route_and_no_networks(spark):
    logs = spark.createDataFrame([("10.1.2.3",), ("010.1.2.3",), ("8.8.8.8",), ("bad",)], "ip string")
    subnets = spark.createDataFrame([(1, "10.9.9.9", "255.0.0.0"), (2, "1.2.3.4", "0.0.0.0"), (3, "x", "y")], "line_id int, ip string, mask string")
    rows = N.requests_by_containing_network(logs, subnets).collect()
    assert sorted(map(tuple, rows)) == [("0.0.0.0", "0.0.0.0", 1, 1), ("10.0.0.0", "255.0.0.0", 2, 1)]
    rows = N.requests_by_containing_network(logs, subnets.where("line_id = 3")).collect()
    assert [tuple(r) for r in rows] == [(None, None, 3, 2)]
