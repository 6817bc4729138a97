"""Binary geo databases, checked against a plain walk of the tree, one address at a time."""

import ipaddress
import os

import pytest

from hostlens.plans import command, geo_releases, reports
from hostlens.sources import geo_database
from hostlens.sources.tables import Tables

IPV4_IN_TREE = 96


class Walk:
    """Looks addresses up in the bytes of a database, bit by bit."""

    def __init__(self, content):
        self.content = content
        start = content.rfind(geo_database.MARKER) + len(geo_database.MARKER)
        self.known = geo_database.decode(content[start:], 0)[0]
        self.count, self.size = self.known["node_count"], self.known["record_size"] // 4
        self.data = content[self.count * self.size + 16:]

    def record(self, node, bit):
        raw = self.content[node * self.size:(node + 1) * self.size]
        if self.size == 7:
            middle = raw[3] & 15 if bit else raw[3] >> 4
            return middle << 24 | int.from_bytes(raw[4:] if bit else raw[:3])
        return int.from_bytes(raw[self.size // 2:] if bit else raw[:self.size // 2])

    def find(self, address):
        """The prefix length and country of the block or gap that holds an address, given as 128 bits."""
        node = depth = 0
        while node < self.count:
            node = self.record(node, address >> 127 - depth & 1)
            depth += 1
        if node == self.count:
            return depth, False, None
        record = geo_database.decode(self.data, node - self.count - 16)[0]
        return depth, True, record.get("country", {}).get("names", {}).get("en")

    def space(self, start, end):
        """Every block and gap from one address to another, in order."""
        while start < end:
            depth, held, country = self.find(start)
            yield start, depth, held, country
            start = (start | (1 << 128 - depth) - 1) + 1


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    return Tables(spark, os.path.join(data_dir, request.param))


@pytest.fixture(scope="module")
def walks(tables):
    return {r.file: Walk(r.content) for r in tables.geo_databases.collect() if geo_database.MARKER in r.content}


def _text(address, family):
    return str(ipaddress.IPv4Address(address) if family == 4 else ipaddress.IPv6Address(address))


def test_blocks_are_those_of_a_plain_walk(tables, walks):
    got = {}
    for r in geo_database.geo_database_import(tables.geo_databases).collect():
        net = ipaddress.ip_network(r.network)
        assert (r.family, r.prefix_len, r.first_address, r.last_address) == (net.version, net.prefixlen, str(net[0]), str(net[-1]))
        assert (r.file, r.network) not in got
        got[r.file, r.network] = r.country
    expected = {}
    for file, walk in walks.items():
        for start, depth, held, country in walk.space(0, 1 << 128):
            if held and start >> 32 == 0:
                expected[file, f"{_text(start, 4)}/{depth - IPV4_IN_TREE}"] = country
            elif held and start >> 32 != 0xFFFF:
                expected[file, f"{_text(start, 6)}/{depth}"] = country
    assert walks and got == expected


def test_changes_are_those_of_every_boundary(tables, walks):
    old, new = sorted(walks, key=lambda file: walks[file].known["build_epoch"])
    expected = []
    for family, spaces in ((4, [(0, 1 << 32)]), (6, [(1 << 48, 0x20010000 << 96), (0x20010001 << 96, 0x2002 << 112), (0x2003 << 112, 1 << 128)])):
        for space in spaces:
            starts = sorted({start for file in (old, new) for start, *_ in walks[file].space(*space)})
            runs = []
            for start, end in zip(starts, [*starts[1:], space[1]]):
                countries = walks[old].find(start)[2], walks[new].find(start)[2]
                if runs and runs[-1][2] == countries:
                    runs[-1][1] = end - 1
                else:
                    runs.append([start, end - 1, countries])
            expected += [(old, new, family, _text(first, family), _text(last, family), *countries)
                         for first, last, countries in runs if countries[0] != countries[1]]
    got = [tuple(r) for r in geo_releases.geo_release_changes(tables.geo_databases).collect()]
    assert expected and sorted(got, key=str) == sorted(expected, key=str)


def test_impact_counts_every_resolved_request(tables, walks):
    old, new = sorted(walks, key=lambda file: walks[file].known["build_epoch"])
    expected = {}
    hosts = reports.resolved_hosts(tables.access_lines, tables.dns_records).filter("address IS NOT NULL").collect()
    for r in hosts:
        countries = tuple(walks[file].find(int(r.hex, 16))[2] for file in (old, new))
        lines, keys = expected.setdefault(countries, [0, set()])
        expected[countries] = [lines + r.cnt, keys | {r.host_key}]
    got = geo_releases.geo_release_impact(tables.access_lines, tables.dns_records, tables.geo_databases).collect()
    assert {(r.old_country, r.new_country): (r.cnt, r.hosts) for r in got} == {
        countries: (lines, len(keys)) for countries, (lines, keys) in expected.items()}
    assert len(got) == len(expected) and {(r.old_file, r.new_file) for r in got} == {(old, new)}


def test_addresses_of_one_smallest_block_are_compared_as_one(spark):
    held = spark.createDataFrame([("old", 4, 8, "0a000000"), ("new", 4, 8, "0a000000"), ("new", 4, 24, "0a000100")],
                                 "file string, family int, prefix_len int, hex string")
    addresses = spark.createDataFrame([(4, "0a000101", 5, 1), (4, "0a000102", 7, 2), (4, "0a010000", 1, 1), (4, "0b000000", 9, 1)],
                                      "family int, hex string, cnt long, hosts long")
    got = geo_releases.by_smallest_block(addresses, held).collect()
    assert {(r.hex, r.length, r.cnt, r.hosts) for r in got} == {("0a000100", 24, 12, 3), ("0a000000", 8, 1, 1)} and len(got) == 2


def test_only_nodes_that_others_have_reached_are_led_further(spark, monkeypatch):
    """Trees made up for the test: one with a shared part, and a damaged one whose records lead back up."""
    trees = {"whole": {0: (1, 2), 1: (3, -1), 2: (3, 3), 3: (4, -1), 4: (-1, 5), 5: (-1, -1), 8: (9, -1), 9: (-1, -1)},
             "damaged": {0: (1, -1), 1: (2, -1), 2: (0, 3), 3: (2, -1)}}

    def ways(tree, node, way):
        """Every way from a node down, not beyond the root if a record leads back to it."""
        for bit, target in enumerate(tree.get(node, ()) if len(way) < 127 and (node or not way) else ()):
            if target >= 0:
                yield target, f"{way}{bit}"
                yield from ways(tree, target, f"{way}{bit}")

    written = []
    write = geo_database.materialize
    monkeypatch.setattr(geo_database, "materialize", lambda df: written.append(write(df)) or written[-1])
    rows = [(file, node, str(bit), target) for file, tree in trees.items() for node, targets in tree.items() for bit, target in enumerate(targets)]
    edges = spark.createDataFrame(rows, "file string, parent bigint, bit string, target bigint")
    got = [tuple(r) for r in geo_database._ways(edges.filter("file = 'whole'")).collect()]
    assert sorted(got) == sorted(("whole", *way) for way in [(0, ""), *ways(trees["whole"], 0, "")])
    assert [{r.node for r in table.collect()} for table in written] == [{1, 2, 3, 4, 5, 9}, {1, 2, 3, 4}, {1, 2}]
    got = [tuple(r) for r in geo_database._ways(edges).collect() if r.file == "damaged"]
    assert sorted(got) == sorted(("damaged", *way) for way in [(0, ""), *ways(trees["damaged"], 0, "")])


def test_damaged_downloads_are_reported(spark, data_dir):
    """Files damaged for the test, beside a whole one."""
    whole = next(r.content for r in Tables(spark, f"{data_dir}/sf0.001").geo_databases.collect() if geo_database.MARKER in r.content)
    walk = Walk(whole)
    metadata = whole[whole.rfind(geo_database.MARKER):]
    tree = whole[:walk.count * walk.size + 16]
    files = {"/a/whole.mmdb": (bytes(whole), None), "/a/empty.mmdb": (b"", "no_metadata"), "/a/page.mmdb": (b"<html>", "no_metadata"),
             "/a/cut.mmdb": (bytes(whole[:-40]), "no_metadata"), "/a/no_tree.mmdb": (bytes(metadata), "tree_cut"),
             "/a/no_data.mmdb": (bytes(tree + b"\xff" * 500 + metadata), "bad_record")}
    databases = spark.createDataFrame([(file, content) for file, (content, _) in files.items()], "file string, content binary")
    got = {r.file: r for r in geo_database.database_files(databases).collect()}
    assert {file: r.error for file, r in got.items()} == {file: error for file, (_, error) in files.items()}
    assert [file for file, r in got.items() if r.blocks] == ["/a/whole.mmdb"] and got["/a/whole.mmdb"].countries > 1
    assert geo_database.geo_database_import(databases.limit(0)).collect() == []
    assert geo_releases.geo_release_changes(databases).collect() == []
