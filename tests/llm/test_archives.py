"""ARC records of both versions through the converter and back."""

import hashlib

import pytest

from touchline.llm.archives import convert_archives, read_arc, warc_date

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def archive(version, records):
    about = f"{version} 0 example\n{V1 if version == 1 else V2}\n"
    more = " 200 - - 0 x.arc" if version == 2 else ""
    out = [f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain{more} {len(about)}\n{about}".encode()]
    out += [f"{url} 192.0.2.9 20010203040506 text/html{more} {len(body)}\n".encode() + body for url, body in records]
    return b"\n".join(out) + b"\n"


def page(key, payload):
    return b"HTTP/1.0 200 OK\r\nX-Key: %d\r\nContent-Length: %d\r\n\r\n" % (key, len(payload)) + payload


@pytest.mark.parametrize("version", [1, 2])
def test_records_follow_the_declared_lengths(version):
    bodies = [b"", b"\n\nhttp://fake 1 2 3 4\n", b"HTTP/1.0 200 OK\r\n\r\nx" * 3, bytes(range(256))]
    found = list(read_arc(archive(version, [(f"http://a.example/{k} b", b) for k, b in enumerate(bodies)])))
    assert [r.body for r in found] == bodies
    assert found[1].fields["URL"] == "http://a.example/1 b" and found[1].fields["Archive-date"] == "20010203040506"


def test_a_broken_archive_names_the_place():
    with pytest.raises(ValueError, match="ends early"):
        list(read_arc(archive(1, [("http://a.example", b"12345")])[:-4]))
    with pytest.raises(ValueError, match="no record line at byte 0"):
        list(read_arc(b"not an archive\n"))


def test_short_dates_are_their_earliest_moment():
    assert warc_date("20240131235959") == "2024-01-31T23:59:59Z"
    assert warc_date("1999") == "1999-01-01T00:00:00Z"


def test_round_trip_with_revisits(spark, tmp_path):
    long, binary = b"long page " * 200, bytes(range(256)) * 8
    first = [("http://a.example/ü", page(1, long)), ("http://b.example", page(2, b"short")), ("http://b.example", page(3, b"short"))]
    second = [("http://c.example", page(9, long)), ("http://d.example", page(5, long)), ("http://e.example", page(6, binary + b"\r\n\r\nWARC/1.1\r\n")), ("http://f.example", page(7, b""))]
    archives = spark.createDataFrame([(archive(1, first), 1), (archive(2, second), 2), (None, 3)], "content binary, digest int")
    got = {r.capture_key: r for r in convert_archives(archives, str(tmp_path / "warc"), "X-Key").collect()}
    payloads = {1: long, 2: b"short", 3: b"short", 9: long, 5: long, 6: binary + b"\r\n\r\nWARC/1.1\r\n", 7: b""}
    assert {k: (r.n_bytes, r.digest) for k, r in got.items()} == {k: (len(p), hashlib.sha1(p).hexdigest()) for k, p in payloads.items()}
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {1: 9, 5: 9}


def test_no_archives(spark, tmp_path):
    none = spark.createDataFrame([], "content binary")
    assert convert_archives(none, str(tmp_path / "warc"), "X-Key").count() == 0


def test_repeated_captures_without_declared_length_or_number(spark, tmp_path):
    payload = b"a page sent in chunks " * 100
    bare = [(f"http://{k}.example", b"HTTP/1.1 200 OK\r\nX-Key: %s\r\n\r\n" % k.encode() + payload) for k in ("1", "2", "2", "none")]
    archives = spark.createDataFrame([(archive(1, bare),)], "content binary")
    got = [(r.capture_key, r.n_bytes, r.record_type, r.refers_to) for r in convert_archives(archives, str(tmp_path / "warc"), "X-Key").collect()]
    size = len(payload)
    assert sorted(got, key=str) == [(1, size, "revisit", 2), (2, size, "response", None), (2, size, "response", None), (None, size, "revisit", 2)]
