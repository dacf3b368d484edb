import gzip
import random

import pytest

from chartprep.llm import archives

NAMES = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}


def arc(version, records):
    """An ARC archive of made-up answers."""
    about = f"{version} 0 test\n{NAMES[version]}\n".encode()
    more = b" 200 - - 0 f" if version == 2 else b""
    out = b"filedesc://t 0.0.0.0 20010203040506 text/plain" + more + b" %d\n" % len(about) + about
    for url, date, block in records:
        out += b"\n" + f"{url} 1.2.3.4 {date} text/html".encode() + more + b" %d\n" % len(block) + block
    return out


def page(n, body):
    return b"HTTP/1.0 200 OK\r\nX-No: %d\r\n\r\n" % n + body


def test_conversion_round_trip(spark, tmp_path):
    body = "é WARC/1.1\r\n\r\n".encode()
    first = arc(1, [("http://a/ b", "20010203040506", page(1, body)), ("http://b/", "2001", page(2, b"")), ("dns:a", "bad", b"a A 1.2.3.4")])
    second = arc(2, [("http://c/", "20020203040506", page(9, body)), ("http://d/", "20020203040506", page(4, b"\xff\x00\n"))])
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(first)
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(second))
    (tmp_path / "arc/cut.arc").write_bytes(first[: first.index(b"http://b/") + 5])
    damaged = archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), "X-No").collect()
    assert [r.archive for r in damaged] == ["cut.arc"]
    rows = archives.read_archives(spark, str(tmp_path / "warc"), archives.warc_records, "X-No").collect()
    assert {r.error for r in rows} == {None}
    assert sum(r.type == "warcinfo" for r in rows) == 3
    found = {r.number: r for r in rows if r.number is not None}
    assert {n: (r.type, r.refers_to_number, r.payload_bytes) for n, r in found.items()} == {
        1: ("revisit", 9, len(body)), 2: ("response", None, 0), 9: ("response", None, len(body)), 4: ("response", None, 3),
    }
    assert bytes(found[4].payload) == b"\xff\x00\n" and found[1].refers_to == found[9].id
    assert found[2].date == "2001-01-01T00:00:00Z" and found[1].uri == "http://a/ b"
    assert [r.uri for r in rows if r.type == "resource"] == ["dns:a"]
    assert len({r.id for r in rows}) == len(rows)


def test_damaged_archives_say_so():
    whole = arc(1, [("http://a/", "2001", page(1, b"text"))])
    cut = list(archives.arc_records("x", whole[:-2]))
    assert cut[-1]["type"] == "damaged" and "shorter" in cut[-1]["error"]
    assert list(archives.arc_records("x", b"no header\n"))[0]["type"] == "damaged"
    assert list(archives.arc_records("x", b"")) == []


def pages_of(records):
    return [r["number"] for r in records if r["type"] == "response"], [r["error"] for r in records if r["type"] == "damaged"]


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("off", [-3, 3, 60, 100_000])
def test_a_wrong_length_costs_one_record(version, off):
    records = [(f"http://{n}/", "20010203040506", page(n, b"<p>text 1 2 3\n" * n)) for n in range(1, 6)]
    whole = arc(version, records)
    size = len(records[1][2])
    damaged = whole.replace(b" %d\nHTTP/1.0 200 OK\r\nX-No: 2" % size, b" %d\nHTTP/1.0 200 OK\r\nX-No: 2" % (size + off))
    numbers, errors = pages_of(list(archives.arc_records("x", damaged, "X-No")))
    assert numbers == [1, 3, 4, 5] and len(errors) == 1
    assert pages_of(list(archives.arc_records("x", gzip.compress(damaged), "X-No")))[0] == numbers
    assert pages_of(list(archives.arc_records("x", whole, "X-No"))) == ([1, 2, 3, 4, 5], [])


def test_a_broken_gzip_member_costs_one_record():
    whole = arc(1, [(f"http://{n}/", "20010203040506", page(n, random.Random(n).randbytes(3000))) for n in range(1, 6)])
    starts = [0, *(whole.index(b"http://%d/" % n) for n in range(1, 6)), len(whole)]
    members = [gzip.compress(whole[a:b]) for a, b in zip(starts, starts[1:])]
    assert pages_of(list(archives.arc_records("x", b"".join(members), "X-No"))) == ([1, 2, 3, 4, 5], [])
    members[2] = members[2][:500] + b"\xff" * 200 + members[2][700:]
    numbers, errors = pages_of(list(archives.arc_records("x", b"".join(members), "X-No")))
    assert numbers == [1, 3, 4, 5] and errors


def test_damaged_warc_records_are_passed_over(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(arc(1, [(f"http://{n}/", "2001", page(n, b"x" * n)) for n in range(1, 6)]))
    archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), "X-No")
    (file,) = (tmp_path / "warc").glob("*.gz")
    whole = gzip.decompress(file.read_bytes())
    damaged = whole.replace(b"X-No: 2", b"X-No: 2, made longer")
    numbers, errors = pages_of(list(archives.warc_records("x", damaged, "X-No")))
    assert numbers == [1, 3, 4, 5] and len(errors) == 1
