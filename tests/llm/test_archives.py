import gzip

import pytest

from demandcast.llm import archives

V1 = "1 0 crawl\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = "2 0 crawl\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(head, pages):
    """An ARC file made up for the test; ``pages`` are (key, url, payload)."""
    more = " 200 - - 0 x.arc" if head is V2 else ""
    out = f"filedesc://x.arc 0.0.0.0 20240101 text/plain{more} {len(head)}\n{head}\n".encode()
    for key, url, payload in pages:
        http = b"" if key is None else f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\nX-Record-Key: {key}\r\n\r\n".encode()
        out += f"{url} 192.0.2.1 20240203040506 text/html{more} {len(http + payload)}\n".encode() + http + payload + b"\n"
    return out


def convert(spark, folder, **options):
    out = f"{folder}/warc"
    archives.write_warc(archives.with_originals(archives.read_arc(spark, f"{folder}/arc"), **options), out)
    return archives.read_warc(spark, out).collect()


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "arc").mkdir()
    tricky = "é\n\nWARC/1.0\r\n\r\n".encode()
    (tmp_path / "arc/one.arc").write_bytes(arc(V1, [(1, "http://a/b c", b"same"), (2, "http://a", tricky), (3, "http://a", b"")]))
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(arc(V2, [(4, "http://b", b"same"), (5, "http://c", b""), (None, "ftp://d", b"\xff\x00")])))
    return tmp_path


def test_payloads_are_stored_once_and_described_in_full(spark, folder):
    found = convert(spark, folder)
    by_key = {r.key: r for r in found}
    assert {k: (r.record_type, r.bytes) for k, r in by_key.items()} == {
        1: ("revisit", 4), 2: ("response", 16), 3: ("revisit", 0), 4: ("response", 4), 5: ("response", 0), None: ("resource", 2),
    }
    assert by_key[1].refers_to == by_key[4].record_id and by_key[3].refers_to == by_key[5].record_id
    assert all(r.digest == archives.sha1(p) for r, p in ((by_key[1], b"same"), (by_key[3], b""), (by_key[None], b"\xff\x00")))
    assert len({r.record_id for r in found}) == 6


def test_small_payloads_can_be_left_alone(spark, folder):
    assert {r.key for r in convert(spark, folder, shared_bytes=5) if r.record_type == "revisit"} == set()


def test_header_fields_and_times(spark, folder):
    rows = {r.key: r for r in archives.read_arc(spark, f"{folder}/arc").collect()}
    assert rows[1].url == "http://a/b c" and rows[4].time == "2024-02-03T04:05:06Z"


def test_a_cut_off_record_is_an_error():
    with pytest.raises(ValueError, match="declares"):
        list(archives.arc_records(arc(V1, [(1, "http://a", b"abcdef")])[:-4]))
