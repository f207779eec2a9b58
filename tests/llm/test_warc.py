import gzip
from hashlib import sha1
from pathlib import Path

import pytest

from claimwise.llm.warc import SEGMENT_BYTES, chunked, cut, decode, parse, read_archives, records, unchunked, write_archives

LONG = "é€𝄞 text\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 3000
#: Made-up pages: empty, short, long and repeated payloads, odd addresses, a missing id and a repeated row.
PAGES = [
    (1, "http://a.example/1", LONG),
    (2, "http://a.example/\n2", LONG),
    (3, None, None),
    (4, "", ""),
    (5, "u", "short"),
    (6, "u", "short"),
    (7, "u", "x" * 999),
    (8, "u", "x" * 999),
    (9, "u", "x" * 1000),
    (12, "u", "x" * 1000),
    (None, "u", "x" * 1000),
    (13, "u", "same row " * 200),
    (13, "u", "same row " * 200),
]


def test_round_trip(spark, scratch_dir):
    path = scratch_dir + "/archives"
    write_archives(spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, row int"), path)
    got = read_archives(spark, path).collect()
    expected = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        last = max(i for i, _, h in PAGES if i is not None and (h or "") == (html or ""))
        revisit = len(data) >= 1000 and page_id != last
        expected.append(
            (page_id, len(data), sha1(data).hexdigest(), "revisit" if revisit else "response", last if revisit else None, None if revisit else data)
        )
    tidy = [(*r[:5], None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(tidy, key=str) == sorted(expected, key=str)
    files = [gzip.decompress(f.read_bytes()) for f in Path(path).glob("*.gz")]
    assert sum(len(list(parse(f))) for f in files) > len(PAGES)
    assert all(f.startswith(b"WARC/1.1\r\n") and f.endswith(b"\r\n\r\n") for f in files if f)


def test_segments_end_between_characters():
    for piece in cut(LONG.encode(), 1001):
        assert len(piece) <= 1001
        piece.decode()
    assert unchunked(chunked(LONG.encode())) == LONG.encode()
    assert unchunked(b"3;name=x\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"


def test_lost_segment_is_an_error():
    data = b"".join(records(7, 1, "u", LONG, sha1(LONG.encode()).hexdigest(), None))
    found = list(parse(data))
    assert len(found) == -(-sum(len(r["block"]) for r in found) // SEGMENT_BYTES)
    whole = b"".join(r["block"] for r in found)
    digest, total = found[0]["payload_digest"], found[-1]["total_length"]
    assert decode(whole, total, digest, "response")[1] == LONG.encode()
    with pytest.raises(ValueError, match="segments"):
        decode(whole[: len(found[0]["block"])], total, digest, "response")
    with pytest.raises(ValueError, match="digest"):
        decode(whole, total, "0" * 40, "response")
