"""CNAME chains, tie rules and name folding of the DNS snapshot.

Names and addresses are made up for the test.
"""

from hostlens.operators import dns

RECORDS = [
    ("direct.example", "A", "10.0.0.2", 1, 60),
    ("direct.example", "A", "10.0.0.1", 1, 60),
    ("direct.example", "AAAA", "2001:db8::1", 0, 60),
    ("v4first.example", "AAAA", "2001:db8::2", 0, 60),
    ("v4first.example", "A", "10.0.0.9", 0, 60),
    ("UPPER.Example.", "A", "10.0.0.3", 0, 60),
    ("alias.example", "CNAME", "Direct.Example.", 0, 60),
    ("alias2.example", "CNAME", "alias.example", 0, 60),
    ("loop-a.example", "CNAME", "loop-b.example", 0, 60),
    ("loop-b.example", "CNAME", "loop-a.example", 0, 60),
    ("dead.example", "CNAME", "nowhere.example", 0, 60),
    ("bad-value.example", "A", "not-an-address", 0, 60),
    ("mail.example", "MX", "10 mx.example.", 0, 60),
    ("two-cnames.example", "CNAME", "zz.example", 1, 60),
    ("two-cnames.example", "CNAME", "upper.example", 0, 60),
    ("own-and-cname.example", "A", "10.0.0.4", 0, 60),
    ("own-and-cname.example", "CNAME", "direct.example", 0, 60),
    ("direct.example", "A", "10.0.0.1", 1, 60),
]
# A chain of nine CNAMEs before an address, one more than allowed.
RECORDS += [(f"c{i}.example", "CNAME", f"c{i + 1}.example", 0, 60) for i in range(9)]
RECORDS += [("c9.example", "A", "10.9.9.9", 0, 60)]
# A chain of eight CNAMEs still resolves.
RECORDS += [(f"d{i}.example", "CNAME", f"d{i + 1}.example", 0, 60) for i in range(8)]
RECORDS += [("d8.example", "A", "10.8.8.8", 0, 60)]


def test_primary_addresses(spark):
    df = spark.createDataFrame(RECORDS, "name string, rtype string, value string, ord int, ttl int")
    got = {r.name: (r.address, r.family, r.hops) for r in dns.dns_primary_address(df).collect()}
    assert got["direct.example"] == ("2001:db8::1", 6, 0)
    assert got["v4first.example"] == ("10.0.0.9", 4, 0)
    assert got["upper.example"] == ("10.0.0.3", 4, 0)
    assert got["alias.example"] == ("2001:db8::1", 6, 1)
    assert got["alias2.example"] == ("2001:db8::1", 6, 2)
    assert got["two-cnames.example"] == ("10.0.0.3", 4, 1)
    assert got["own-and-cname.example"] == ("10.0.0.4", 4, 0)
    assert got["d0.example"] == ("10.8.8.8", 4, 8)
    for name in ["loop-a.example", "dead.example", "bad-value.example", "mail.example", "c0.example"]:
        assert got[name] == (None, None, None), name
    assert len(got) == len({r[0].lower().rstrip(".") for r in RECORDS})


def test_broken_chains_and_multi_address(spark):
    df = spark.createDataFrame(RECORDS, "name string, rtype string, value string, ord int, ttl int")
    broken = {r.name: r.reason for r in dns.dns_broken_chains(df).collect()}
    assert broken == {"loop-a.example": "loop", "loop-b.example": "loop", "dead.example": "dead_end",
                      "c0.example": "too_long"}
    multi = {r.name: (r.addresses, r.chosen) for r in dns.dns_multi_address(df).collect()}
    assert multi == {"direct.example": (3, "2001:db8::1"), "v4first.example": (2, "10.0.0.9")}
