"""Address literal parsing, checked against Python's ipaddress module."""

import ipaddress
import random

from pyspark.sql import functions as F

from hostlens.functions import ip


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "h string")
    df = ip.with_ip_text(ip.with_ip(df, "h"), "family", "hex", "address")
    return {r.h: (r.family, r.address) for r in df.collect()}


def _python_canonical(text):
    inner = text[1:-1] if text.startswith("[") and text.endswith("]") else text
    if "%" in inner:
        return (None, None)
    try:
        addr = ipaddress.IPv6Address(inner)
    except ValueError:
        addr = None
    if addr is not None:
        if addr.ipv4_mapped is not None:
            return (4, str(addr.ipv4_mapped))
        return (6, addr.compressed)
    try:
        return (4, str(ipaddress.IPv4Address(text)))
    except ValueError:
        return (None, None)


def test_random_addresses_match_ipaddress(spark):
    rnd = random.Random(11)
    texts = []
    for _ in range(1500):
        if rnd.random() < 0.6:
            masks = [(1 << 128) - 1, ((1 << 128) - 1) ^ ((1 << 64) - 1), (0xFFFF << 112) | 0xFFFF,
                     (1 << 32) - 1]
            value = rnd.getrandbits(128) & rnd.choice(masks)
            if rnd.random() < 0.1:
                value = (0xFFFF << 32) | rnd.getrandbits(32)
            addr = ipaddress.IPv6Address(value)
            texts.append(rnd.choice([addr.compressed, addr.exploded, addr.exploded.upper(),
                                     "[" + addr.compressed + "]"]))
        else:
            texts.append(str(ipaddress.IPv4Address(rnd.getrandbits(32))))
    got = _parse(spark, texts)
    for text in texts:
        assert got[text] == _python_canonical(text), text


def test_forms_python_does_not_accept(spark):
    got = _parse(spark, ["010.004.002.001", "10.4.513", "10.263169", "167772161", "198.51.25607",
                         "::ffff:10.4.2.1", "::ffff:a04:201", "[2001:DB8:0:0:0:0:0:2]", "0"])
    assert got["010.004.002.001"] == (4, "10.4.2.1")
    assert got["10.4.513"] == (4, "10.4.2.1")
    assert got["10.263169"] == (4, "10.4.4.1")
    assert got["167772161"] == (4, "10.0.0.1")
    assert got["198.51.25607"] == (4, "198.51.100.7")
    assert got["::ffff:10.4.2.1"] == (4, "10.4.2.1")
    assert got["::ffff:a04:201"] == (4, "10.4.2.1")
    assert got["[2001:DB8:0:0:0:0:0:2]"] == (6, "2001:db8::2")
    assert got["0"] == (4, "0.0.0.0")


def test_not_literals(spark):
    texts = ["300.1.2.1", "10.1.2.3.9", "2001:db8::a::b", "", " 10.1.1.1", "fe80::1%eth0", "1.2.3.",
             "1..2", "4294967296", "1:2:3:4:5:6:7:8::", ":::", "a.example.com", "[10.1.1.1]",
             "::ffff:1.2.3.256", "2001:db8::g"]
    got = _parse(spark, texts)
    for text in texts:
        assert got[text] == (None, None), text


def test_rfc5952_compression(spark):
    got = _parse(spark, ["2001:db8:0:0:1:0:0:1", "0:0:1:0:0:0:0:0", "1:0:0:0:0:0:0:0", "0:0:0:0:0:0:0:0",
                         "2001:db8:0:1:1:1:1:1"])
    assert got["2001:db8:0:0:1:0:0:1"][1] == "2001:db8::1:0:0:1"
    assert got["0:0:1:0:0:0:0:0"][1] == "0:0:1::"
    assert got["1:0:0:0:0:0:0:0"][1] == "1::"
    assert got["0:0:0:0:0:0:0:0"][1] == "::"
    assert got["2001:db8:0:1:1:1:1:1"][1] == "2001:db8:0:1:1:1:1:1"


def test_network_masks_against_ipaddress(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(400):
        family = rnd.choice([4, 6])
        bits = 32 if family == 4 else 128
        value = rnd.getrandbits(bits)
        length = rnd.randint(0, bits)
        rows.append((family, format(value, f"0{bits // 4}x"), length))
    df = spark.createDataFrame(rows, "family int, hex string, len int")
    out = df.select("family", "hex", "len", ip.network_hex(F.col("hex"), F.col("len")).alias("lo"),
                    ip.last_hex(F.col("hex"), F.col("len")).alias("hi")).collect()
    for r in out:
        bits = 32 if r.family == 4 else 128
        net = ipaddress.ip_network((int(r.hex, 16), r.len), strict=False) if r.family == 4 else \
            ipaddress.IPv6Network((int(r.hex, 16), r.len), strict=False)
        assert int(r.lo, 16) == int(net.network_address), r
        assert int(r.hi, 16) == int(net.broadcast_address), r
        assert len(r.lo) == len(r.hi) == bits // 4
