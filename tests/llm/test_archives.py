import gzip
import hashlib
import os

import pytest

from scrubline.llm import warc_archives as warc

#: Made-up pages: copies of long and short ones, missing parts, and line breaks where archives have theirs.
LONG = "<p>" + "lorem ipsum " * 100 + "</p>"
PAGES = [
    (1, "http://a.example/1", LONG), (2, "http://a.example/2", LONG), (9, None, LONG), (3, "http://b.example/", "short"), (4, "x\r\ny", "short"),
    (5, "http://c.example/", None), (6, "http://c.example/6", ""), (7, "u", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nb\r\n"),
    (8, "u", "ends so\r\n\r\n"), (10, "u", "漢字 🙂\n" * 200), (None, "u", LONG), (11, "u", "\r\n\r\n\r\n" * 500), (12, "u", "y" * 3_000_000),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archives"))
    pages = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, digest int").repartition(3)
    warc.write_archives(pages, f"{folder}/whole")
    return folder, warc.normalise(spark, f"{folder}/whole", f"{folder}/members")


def test_pages_come_back(spark, archives):
    rows = {r.page_id: r for r in warc.read_records(spark, f"{archives[0]}/members").collect()}
    assert len(rows) == len(PAGES)
    for page, url, html in PAGES:
        data, row = (html or "").encode(), rows[page]
        refers = 9 if html == LONG and page != 9 else None
        assert (row.record_type, row.refers_to) == ("revisit" if refers else "response", refers)
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert row.payload == (None if refers else data)
        assert row.url == (url and url.replace("\r", "%0A").replace("\n", "%0A"))


def test_every_record_is_a_member(archives):
    folder, files = archives
    for row in files.collect():
        data = open(f"{folder}/members/archives/{row.archive}", "rb").read()
        places = [tuple(map(int, line.split())) for line in open(f"{folder}/members/archives/{row.offsets}")]
        assert len(places) == row.n_records and sum(n for _, n in places) == len(data)
        members = [gzip.decompress(data[a : a + n]) for a, n in places]
        assert all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members)
        assert b"".join(members) == gzip.decompress(data)
    whole = [f for f in os.listdir(f"{folder}/whole") if f.endswith(".gz")]
    assert len(whole) == files.count()


def test_cut_off_archive_is_an_error():
    with pytest.raises(ValueError):
        list(warc.split_records(iter([b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"])))


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/whole")
    warc.normalise(spark, f"{tmp_path}/whole", f"{tmp_path}/members")
    assert warc.read_records(spark, f"{tmp_path}/members").count() == 0
