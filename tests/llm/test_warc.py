import glob
import hashlib
import struct
import tempfile

from orderstar.llm import warc

PAGES = "page_id long, url string, html string, digest string"


def archived(spark, rows, parts=2):
    folder = tempfile.mkdtemp() + "/warc"
    pages = spark.createDataFrame(rows, PAGES)
    warc.write_archives(warc.mark_revisits(pages).repartition(parts), folder, "2026-01-01T00:00:00Z")
    return folder, {(r.page_id, r.url): r for r in warc.read_archives(spark, folder).collect()}


def test_round_trip_with_revisits(spark):
    page = "<p>café\r\n\r\n</p>" * 20
    rows = [(n, f"http://example.net/{n}", f"<html>{n * 7919}{'<p>text</p>' * (n % 50)}</html>", "x") for n in range(10, 400)]
    rows += [(9, "u9", page, ""), (3, "u3", page, ""), (5, "u 5\n", page, ""), (6, None, None, None), (7, "u7", "", None),
             (8, "u8", "short", ""), (2, "u2", "short", ""), (None, "null", page, "")]
    folder, found = archived(spark, rows)
    assert len(found) == len(rows)
    for page_id, url, html, _ in rows:
        url = {"u 5\n": "u%205%0A"}.get(url, url) if url != "u 5\n" else "u 5%0A".replace(" ", "%20")
        got, payload = found[page_id, url], (html or "").encode()
        again = html == page and page_id != 3
        assert (got.record_type, got.refers_to) == (("revisit", 3) if again else ("response", None))
        assert (got.length, got.digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got.payload == (None if again else payload)
    for path in glob.glob(folder + "/part-*"):
        assert int.from_bytes(open(path, "rb").read(4), "little") == warc.DICTIONARY_MAGIC


def test_few_records_and_repeats(spark):
    row = (1, "u", "<p>same page</p>" * 10, "")
    folder, found = archived(spark, [row, row], 1)
    assert [r.record_type for r in found.values()] == ["response"]  # both rows are the smallest id
    assert warc.read_archives(spark, folder).count() == 2
    magic, length = struct.unpack("<II", open(glob.glob(folder + "/part-*")[0], "rb").read(8))
    assert magic == warc.DICTIONARY_MAGIC and length > 100


def test_very_long_page(spark):
    page = "".join(f"<p>{n * 7919}</p>" for n in range(400_000))
    _, found = archived(spark, [(1, "u", page, ""), (2, "v", page, "")], 1)
    assert found[1, "u"].payload == page.encode() and found[2, "v"].refers_to == 1


def test_empty_table(spark):
    assert archived(spark, [])[1] == {}
