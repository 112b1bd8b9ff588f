"""ARC archives converted to WARC and read back.  All archives are made up for the test."""

import base64
import gzip
import hashlib
import os
import time

from tagmesh.llm.webarchive import arc_records, convert_arc, read_warc, unzipped

HEADERS = {1: b"URL IP-address Archive-date Content-type Archive-length",
           2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def archive(version, records):
    about = b"%d 0 test\n%b\n" % (version, HEADERS[version])
    more = b" 200 - - 0 test.arc" if version == 2 else b""
    made = b"filedesc://test.arc 0.0.0.0 20240102030405 text/plain%b %d\n%b\n" % (more, len(about), about)
    for url, payload in records:
        block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + payload
        made += b"%b 192.0.2.7 20240102030405 text/html%b %d\n%b\n" % (url, more, len(block), block)
    return made


def converted(spark, scratch, files):
    source, target = os.path.join(scratch, "arc"), os.path.join(scratch, "warc")
    os.mkdir(source)
    for name, content in files.items():
        with open(os.path.join(source, name), "wb") as out:
            out.write(content)
    convert_arc(spark, source, target)
    return read_warc(spark, target).collect()


def test_payloads_survive_in_both_versions(spark, scratch):
    tricky = [b"plain", b"line\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nmore", bytes(range(256)), b"http://x 1 2 3 4\n", b"", b"z" * 3_000_000]
    files = {"one.arc": archive(1, [(b"http://a/%d" % i, p) for i, p in enumerate(tricky)]),
             "two.arc.gz": gzip.compress(archive(2, [(b"http://b/%d" % i, b"2" + p) for i, p in enumerate(tricky)]))}
    rows = converted(spark, scratch, files)
    found = {r.url: bytes(r.payload) for r in rows}
    assert found == {f"http://a/{i}": p for i, p in enumerate(tricky)} | {f"http://b/{i}": b"2" + p for i, p in enumerate(tricky)}
    for r in rows:
        assert r.record_type == "response" and r.date == "2024-01-02T03:04:05Z"
        assert r.payload_digest == base64.b32encode(hashlib.sha1(bytes(r.payload)).digest()).decode()
    assert len({r.record_id for r in rows}) == len(rows)


def test_equal_payloads_are_stored_once(spark, scratch):
    rows = converted(spark, scratch, {"a.arc": archive(1, [(b"http://a/%d" % i, b"same" if i % 2 else b"") for i in range(6)])})
    for size in (0, 4):
        same = [r for r in rows if r.payload_bytes == size]
        first, = (r for r in same if r.record_type == "response")
        assert len(same) == 3 and {r.refers_to for r in same if r.record_type == "revisit"} == {first.record_id}
        assert first.url == f"http://a/{1 if size else 0}"


def test_damaged_archives(spark, scratch):
    whole = archive(1, [(b"http://a/1", b"first"), (b"http://a/2", b"second payload")])
    assert [r[6] for r in arc_records(b"noise\n\n" + whole[:-9])] == [b"first", b"second"]
    assert [r[-1] for r in arc_records(whole[:-9])] == [False, True]
    assert list(arc_records(b"")) == []
    assert converted(spark, scratch, {"empty.arc": b"", "header.arc": archive(1, [])}) == []


def test_archives_of_many_gzip_members():
    parts = [os.urandom(n) for n in (0, 1, 16_000, 16_384, 50_000)]
    assert unzipped(b"".join(map(gzip.compress, parts))) == b"".join(parts)
    assert unzipped(gzip.compress(b"")) == b"" and unzipped(b"plain") == b"plain"
    assert b"".join(parts).startswith(unzipped(gzip.compress(b"".join(parts))[:40_000]))

    def seconds(members):
        start = time.process_time()
        unzipped(gzip.compress(os.urandom(8_000)) * members)
        return time.process_time() - start

    assert seconds(8_000) < 3 * seconds(4_000) + 0.1
