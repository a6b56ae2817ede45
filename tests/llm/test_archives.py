"""Archives written and read back: payload digests, revisits and ZIP64 directories."""

import hashlib
import io
import zipfile

from alphaloom.llm import archives


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "READ_BYTES", 300)
    long, rows = "é<p>" * 400, []
    rows += [(k, f"http://x/{k}\r\n é", long, 1) for k in (3, 9, 5)] + [(11, None, None, 1), (12, "u", "", 1), (13, "u", "short", 1), (14, "u", "short", 1), (15, "u", "a\r\n\r\nb" * 9999, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to int")
    packages = archives.write_archives(pages, f"file://{tmp_path}/web")
    got = {r.page_id: tuple(r)[1:] for r in archives.read_archives(packages).collect()}
    expected = {}
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        revisit = page_id in (3, 5)
        expected[page_id] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None)
    assert got == expected
    with zipfile.ZipFile(packages.first().path.removeprefix("file://")) as package:
        assert package.testzip() is None and package.namelist() == [archives.RECORDS, archives.INDEX]


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.read_archives(archives.write_archives(pages, f"file://{tmp_path}")).collect() == []


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for name in "abc":
            package.writestr(name, name * 100)
        package.writestr("packed", "x" * 100, zipfile.ZIP_DEFLATED)
    data = file.getvalue()
    assert b"PK\x06\x06" in data
    members = archives.central_directory(lambda at, n: data[at : at + n], len(data))
    assert {k: data[a : a + n] for k, (a, n) in members.items()} == {k: k.encode() * 100 for k in "abc"}
