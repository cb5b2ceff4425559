import zstandard

from eventide.llm.archives import frame_end, payload_digest, read_archives, read_records, record, write_archives

DATE = "2026-03-02T00:00:00Z"


def test_round_trip(spark, tmp_path):
    html = [f"<p>page {i % 30} {'text ' * (i % 7)}</p>" for i in range(200)] + ["", None, "é\r\n\r\n中" * 3, "big" * 200_000]
    pages = [(i, f"http://a/{i}\n\r é" if i % 3 else None, h, "x") for i, h in enumerate(html)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, kept string").repartition(3)
    write_archives(df, str(tmp_path / "warc"))
    rows = {int(r.record_id.rpartition(":")[2]): r for r in read_archives(spark, str(tmp_path / "warc")).collect()}
    assert len(rows) == len(pages)
    latest = {(h or "").encode(): i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        data, r = (h or "").encode(), rows[i]
        assert (r.payload_bytes, r.payload_digest, r.error) == (len(data), payload_digest(data), None)
        if latest[data] == i:
            assert (r.record_type, bytes(r.payload), r.refers_to) == ("response", data, None)
        else:
            assert (r.record_type, r.payload, r.refers_to) == ("revisit", None, f"urn:page:{latest[data]}")


def test_repeated_ids_keep_their_payloads(spark, tmp_path):
    pages = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (3, "c")]
    write_archives(spark.createDataFrame([(i, "http://a", h) for i, h in pages], "page_id long, url string, html string"),
                   str(tmp_path / "warc"))
    rows = read_archives(spark, str(tmp_path / "warc")).collect()
    assert sorted((r.record_id[-1], bytes(r.payload or b""), r.refers_to) for r in rows) == [
        ("1", b"", "urn:page:2"), ("1", b"b", None), ("1", b"b", None), ("2", b"a", None), ("3", b"c", None)]


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "warc"))
    assert read_archives(spark, str(tmp_path / "warc")).count() == 0


def test_damaged_records_are_reported():
    one = record("urn:page:1", "http://a/", b"hello", None, DATE)
    pack = zstandard.ZstdCompressor().compress
    # Deliberately wrong records: a changed payload, a wrong length, no header, and a frame that is cut off.
    bad = [one.replace(b"hello", b"hellO"), one[:-5] + one[-4:], b"nothing", one.replace(b"WARC-Date", b"Date")]
    rows = list(read_records(b"".join(map(pack, [one, *bad, one])) + pack(one)[:-3]))
    assert [bool(r.get("error")) for r in rows] == [False, True, True, True, True, False, True]
    assert rows[0]["payload"] == b"hello"


def test_compressed_dictionary_and_streamed_frames():
    records = [record(f"urn:page:{i}", "http://a/", f"text {i} of many".encode() * 5, None, DATE) for i in range(200)]
    dictionary = zstandard.train_dictionary(2_000, records)
    inner = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    content = b"\x5d\x2a\x4d\x18" + len(inner).to_bytes(4, "little") + inner
    for r in records:
        stream = zstandard.ZstdCompressor(dict_data=dictionary).compressobj()  # such frames don't state their size
        content += stream.compress(r) + stream.flush()
    assert [r["record_id"] for r in read_records(content)] == [f"urn:page:{i}" for i in range(200)]
    assert frame_end(memoryview(content), 0) == 8 + len(inner)
