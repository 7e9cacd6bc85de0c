"""Archives: round trip, revisits, and recovery from damage."""

import gzip

from ferrule.llm import warc
from ferrule.session import scratch_path


def test_round_trip_with_revisits_and_odd_pages(spark):
    long = "<p>é</p>" * 30
    pages = [(3, "http://a/", long), (1, None, long), (2, "http://b/", "tiny"), (4, "http://c/\r\nX: 1", "tiny"), (5, "u", None), (6, "u", "WARC/1.1\r\n\r\n\r\n" * 9)]
    path = scratch_path(spark, "test-warc")
    warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    found = {r["id"]: r for r in warc.read_archive(spark, path).collect()}
    assert len(found) == len(pages) and all(r["gap"] is None for r in found.values())
    assert (found["3"]["type"], found["3"]["refers_to"], found["3"]["payload_bytes"]) == ("revisit", "1", len(long.encode()))
    assert {k for k, r in found.items() if r["type"] == "response"} == {"1", "2", "4", "5", "6"}
    for page, _, html in pages[1:]:
        assert bytes(found[str(page)]["payload"]) == (html or "").encode()


def test_salvage_goes_on_after_damage():
    # Records made up for the test; two of them are damaged on purpose.
    record = lambda body: b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    sound, member = record(b"one"), gzip.compress(record(b"two"))
    cut = record(b"lost")[:-9]
    broken = bytearray(gzip.compress(record(b"gone")))
    broken[20] ^= 255
    data = sound + cut + member + bytes(broken) + sound + b"junk"
    found = list(warc.salvage(data))
    assert [r["block"] for _, _, r, _ in found if r] == [b"one", b"two", b"one"]
    gaps = [(a, b) for a, b, r, _ in found if r is None]
    first = len(sound)
    second = first + len(cut) + len(member)
    assert gaps == [(first, first + len(cut)), (second, second + len(broken)), (len(data) - 4, len(data))]
    assert sum(b - a for a, b, *_ in found) == len(data)


def test_every_record_of_a_gzip_member_is_read():
    # Records made up for the test, with junk between them.
    record = lambda body: b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    member = gzip.compress(record(b"one") + record(b"two") + b"junk" + record(b"three"))
    found = list(warc.salvage(member + gzip.compress(record(b"four"))))
    assert [r and r["block"] for _, _, r, _ in found] == [b"one", b"two", None, b"three", b"four"]
    assert [(a, b) for a, b, *_ in found[:4]] == [(0, len(member))] * 4 and found[2][3] == "no version line"
