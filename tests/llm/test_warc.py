import gzip
import json
from pathlib import Path

from corazon.llm import warc

SCHEMA = "page_id long, url string, html string, extra string"


def test_pages_survive_the_round_trip(spark, scratch):
    html = ["<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", "<p>a</p>", "WARC/1.", "long " * 50_000, "<p>a</p>", "\r\n\r\n"]
    rows = [(n, None if n == 2 else f"http://x.example/{n}\nWARC/1.0", text, "z") for n, text in enumerate(html)]
    warc.write_monolithic(warc.page_records(spark.createDataFrame(rows, SCHEMA).repartition(2)), f"{scratch}/one")
    assert warc.normalise(spark, f"{scratch}/one", f"file://{scratch}/members") == len(html)
    found = {int(r.record_id[10:-1]): r for r in warc.read_records(spark, f"file://{scratch}/members").collect()}
    originals = {0: 7, 4: 7, 1: 2}
    for n, text in enumerate(html):
        payload = (text or "").encode()
        row = found[n]
        assert (row.record_type, row.refers_to) == (("revisit", f"<urn:page:{originals[n]}>") if n in originals else ("response", None))
        assert (row.payload_length, row.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert bytes(row.payload) == (b"" if n in originals else payload)


def test_rewritten_archive_is_one_valid_gzip_with_a_matching_index(spark, scratch):
    records = [f"WARC/1.0\r\nWARC-Record-ID: <r{n}>\r\nContent-Length: {n}\r\n\r\n" + "y" * n for n in range(20)]
    Path(f"{scratch}/in").mkdir()
    Path(f"{scratch}/in/crawl.warc.gz").write_bytes(gzip.compress("".join(r + "\r\n\r\n" for r in records).encode()))
    warc.normalise(spark, f"{scratch}/in", f"file://{scratch}/out")
    data = Path(f"{scratch}/out/crawl.warc.gz").read_bytes()
    assert gzip.decompress(data).decode() == "".join(r + "\r\n\r\n" for r in records)
    for line, record in zip(Path(f"{scratch}/out/crawl.index.jsonl").read_text().splitlines(), records, strict=True):
        entry = json.loads(line)
        assert gzip.decompress(data[entry["offset"] : entry["offset"] + entry["length"]]).decode() == record + "\r\n\r\n"


def test_archives_whose_names_begin_alike_stay_apart(spark, scratch):
    Path(f"{scratch}/alike").mkdir()
    for n, name in enumerate(("web crawl.1.warc.gz", "web crawl.2.warc.gz")):
        record = f"WARC/1.0\r\nWARC-Record-ID: <r{n}>\r\nContent-Length: 1\r\n\r\n{n}\r\n\r\n"
        Path(f"{scratch}/alike/{name}").write_bytes(gzip.compress(record.encode()))
    assert warc.normalise(spark, f"{scratch}/alike", f"file://{scratch}/apart") == 2
    found = {(r.archive, r.record_id, bytes(r.payload)) for r in warc.read_records(spark, f"file://{scratch}/apart").collect()}
    assert found == {("web crawl.1", "<r0>", b"0"), ("web crawl.2", "<r1>", b"1")}


def test_no_pages(spark, scratch):
    warc.write_monolithic(warc.page_records(spark.createDataFrame([], SCHEMA)), f"{scratch}/none")
    assert warc.normalise(spark, f"{scratch}/none", f"file://{scratch}/nothing") == 0
    assert warc.read_records(spark, f"file://{scratch}/nothing").count() == 0


def test_pages_with_repeated_or_missing_ids_keep_their_payloads(spark, scratch):
    pages = [(1, "a"), (1, "b"), (2, "a"), (None, "c"), (None, "a"), (3, "d"), (None, "e"), (None, "e")]
    rows = spark.createDataFrame([(n, "u", text) for n, text in pages], "page_id long, url string, html string")
    warc.write_monolithic(warc.page_records(rows), f"{scratch}/one")
    warc.normalise(spark, f"{scratch}/one", f"file://{scratch}/members")
    found = [(r.record_id, r.record_type, r.refers_to, r.payload_digest) for r in warc.read_records(spark, f"file://{scratch}/members").collect()]
    ids = {n: f"<urn:page:{'null' if n is None else n}>" for n, _ in pages}
    revisits = {(1, "a"), (None, "a")}
    expected = [(ids[n], "revisit" if (n, t) in revisits else "response", ids[2] if (n, t) in revisits else None, warc.payload_digest(t.encode())) for n, t in pages]
    assert sorted(found, key=str) == sorted(expected, key=str)
