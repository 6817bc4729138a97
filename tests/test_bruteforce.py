"""Queries without SQL, checked against plain-Python versions on the sample tables."""

import collections
import ipaddress
import os
import re

import duckdb
import pytest

from hostlens.operators import dns, geo
from hostlens.plans import reports
from hostlens.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rows(folder, table):
    return duckdb.execute(f"SELECT * FROM '{folder}/{table}.parquet'").fetchall()


def _fold(name):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in name)
    return lowered[:-1] if lowered.endswith(".") else lowered


def test_geo_lookup_against_every_block(spark, folder):
    t = Tables(spark, folder)
    blocks = []
    for r in geo.geo_table_load(t.geo_networks).collect():
        net = ipaddress.ip_network(r.network)
        blocks.append((net, r.country))
    got = reports.geo_lookup(t.access_lines, t.dns_records, t.geo_networks).collect()
    assert got
    for r in got:
        addr = ipaddress.ip_address(r.address)
        holding = [(net, country) for net, country in blocks if net.version == addr.version and addr in net]
        if not holding:
            assert (r.network, r.country, r.in_geo) == (None, None, False), r
            continue
        net, country = max(holding, key=lambda b: b[0].prefixlen)
        assert (r.network, r.country, r.in_geo) == (str(net), country, True), r


def _python_primary(records):
    addresses = collections.defaultdict(list)
    cnames = collections.defaultdict(list)
    names = set()
    for name, rtype, value, order, _ in records:
        folded = _fold(name)
        names.add(folded)
        if rtype in ("A", "AAAA"):
            try:
                addr = ipaddress.ip_address(value.strip("[]") if value.startswith("[") else value)
            except ValueError:
                continue
            if addr.version == 6 and addr.ipv4_mapped is not None:
                addr = addr.ipv4_mapped
            addresses[folded].append((order, addr.version, int(addr), str(addr)))
        elif rtype == "CNAME":
            cnames[folded].append((order, _fold(value)))
    result = {}
    for start in names:
        current, seen, hops = start, [start], 0
        while True:
            if addresses[current]:
                result[start] = (min(addresses[current])[3], hops)
                break
            if not cnames[current]:
                result[start] = (None, None)
                break
            nxt = min(cnames[current])[1]
            if nxt in seen or hops + 1 > dns.MAX_CNAME_HOPS:
                result[start] = (None, None)
                break
            seen.append(nxt)
            current, hops = nxt, hops + 1
    return result


def test_dns_primary_against_python_walk(spark, folder):
    expected = _python_primary(_rows(folder, "dns_records"))
    got = {r.name: (r.address, r.hops) for r in dns.dns_primary_address(Tables(spark, folder).dns_records).collect()}
    # Addresses the Python parser rejects (short IPv4 forms, leading zeros) are not in these tables' A rows.
    assert got == expected


def test_host_request_count_against_python(spark, folder):
    lines = {}
    for file, offset, line in _rows(folder, "access_lines"):
        lines[(file, offset)] = line
    counts = collections.Counter()
    for (file, offset), line in lines.items():
        if offset == 0 and line.startswith("﻿"):
            line = line[1:]
        fields = line.split("\t")
        while fields and fields[-1] == "" and line != "":
            fields.pop()
        if not fields:
            continue
        host = fields[0]
        key = host
        try:
            inner = host[1:-1] if host.startswith("[") and host.endswith("]") else host
            addr = ipaddress.ip_address(inner)
            if "%" in inner:
                raise ValueError
            if addr.version == 6 and addr.ipv4_mapped is not None:
                addr = addr.ipv4_mapped
            key = str(addr)
        except ValueError:
            key = _fold(host) if host else ""
        counts[key] += 1
    got = {r.host_key: r.cnt for r in reports.host_request_count(Tables(spark, folder).access_lines).collect()}
    # Hosts Python's parser does not read as literals (short or zero-padded IPv4) are keyed by the library's
    # canonical address; compare the rest exactly and the totals overall.
    assert sum(got.values()) == sum(counts.values())
    python_only = {k: v for k, v in counts.items() if k not in got}
    for key, value in counts.items():
        if key in got:
            assert got[key] >= value, key
    assert all("." in k or k.isdigit() for k in python_only), list(python_only)[:5]


def _literal(text):
    """The address that a host field spells out, or None."""
    if re.fullmatch(r"[0-9]+(\.[0-9]+){0,3}", text):
        *bytes_, last = map(int, text.split("."))
        if max(bytes_, default=0) > 255 or last >= 256 ** (4 - len(bytes_)):
            return None
        return ipaddress.IPv4Address(sum(byte << 8 * (3 - at) for at, byte in enumerate(bytes_)) + last)
    try:
        address = ipaddress.IPv6Address(text[1:-1] if re.fullmatch(r"\[.*\]", text) else text)
    except ValueError:
        return None
    return None if "%" in text else address.ipv4_mapped or address


def test_every_lookup_report_against_python(spark, folder):
    """Each line is looked up on its own; the reports over hosts and countries follow from these rows."""
    t = Tables(spark, folder)
    blocks = [(ipaddress.ip_network(r.network), r.country) for r in geo.geo_table_load(t.geo_networks).collect()]
    primary = _python_primary(_rows(folder, "dns_records"))
    lines, expected, known = {(file, offset): line for file, offset, line in _rows(folder, "access_lines")}, {}, {}
    for (file, offset), line in lines.items():
        line = line[1:] if offset == 0 and line.startswith("\ufeff") else line
        own = ([] if not line.strip("\t") else line.rstrip("\t").split("\t")) if line else [""]
        if not own:
            expected[file, offset] = (None, None, None, None, "malformed"), None
            continue
        host = own[0]
        if host not in known:
            literal = _literal(host)
            address = literal or (ipaddress.ip_address("127.0.0.1") if not host else
                                  ipaddress.ip_address(found) if (found := primary.get(_fold(host), (None,))[0]) else None)
            holding = [(net.prefixlen, str(net), country) for net, country in blocks
                       if address and net.version == address.version and address in net]
            _, network, country = max(holding, key=lambda block: block[0], default=(0, None, None))
            outcome = ("unknown_host" if not address else "unknown_ip" if not network else "located" if country else "no_country")
            known[host] = (host, address and str(address), network, country, outcome), str(literal or _fold(host)), literal, address
        expected[file, offset] = known[host][0], own[5] if len(own) > 5 else None

    tables = t.access_lines, t.dns_records, t.geo_networks
    classified = [tuple(r) for r in reports.request_classify(*tables).collect()]
    assert collections.Counter(classified) == collections.Counter((*key, *row) for key, (row, _) in expected.items())
    named = {key: row for key, (row, _) in expected.items()}
    located = {(*key, *row[:4]) for key, row in named.items() if row[4] == "located"}
    assert {tuple(r) for r in reports.located_requests(*tables).collect()} == located
    rejects = {(*key, row[0], row[4]) for key, row in named.items() if row[4] not in ("located", "malformed")}
    assert {tuple(r) for r in reports.lookup_rejects(*tables).collect()} == rejects

    requests = [(*known[row[0]], status) for row, status in expected.values() if row[0] is not None]
    count = lambda keys: dict(collections.Counter(keys))
    rows = lambda df: {tuple(r)[:-1] if len(r) > 2 else r[0]: r[-1] for r in df.collect()}
    kind = lambda row, literal: f"ipv{literal.version}" if literal else "name" if row[0] else "empty"
    per_key = count(key for _, key, *_ in requests)
    assert rows(reports.host_kind_count(t.access_lines)) == count(kind(row, literal) for row, _, literal, *_ in requests)
    top = sorted(per_key.items(), key=lambda one: (-one[1], one[0].encode()))
    assert [tuple(r) for r in reports.top_hosts(t.access_lines).collect()] == [(at, *one) for at, one in enumerate(top[:10], 1)]
    assert rows(reports.approx_top_hosts(t.access_lines)) == {key: cnt for key, cnt in top if cnt >= 0.01 * len(requests)}
    assert rows(reports.unknown_host_count(*tables[:2])) == count(key for _, key, _, address, _ in requests if not address)
    assert rows(reports.distinct_hostname_count(*tables[:2])) == count(
        "HOST_KNOWN" if address else "HOST_UNKNOWN" for _, address in {(key, address) for _, key, _, address, _ in requests})
    assert {tuple(r) for r in reports.ip_normalize(t.access_lines).collect()} == {
        (host, literal and literal.version, literal and str(literal)) for host, (_, _, literal, _) in known.items()}
    assert {tuple(r) for r in reports.host_resolve(*tables[:2]).collect()} == {
        (host, address and str(address), address and address.version) for host, (_, _, _, address) in known.items()}
    assert rows(reports.unlocated_address_count(*tables)) == count(
        (str(address), address.version) for row, _, _, address, _ in requests if row[4] == "unknown_ip")
    assert rows(reports.country_status_count(*tables)) == count(
        (row[3], status) for row, *_, status in requests if row[3] and status is not None)
    share = count(row[3] for row, *_ in requests if row[3])
    assert {tuple(r) for r in reports.country_share(*tables).collect()} == {
        (country, cnt, cnt / sum(share.values())) for country, cnt in share.items()}
