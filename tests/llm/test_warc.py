"""Test WARC round trips and format compatibility using synthetic pages."""

import hashlib
import struct
from collections import Counter
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pyarrow.parquet as pq
import pytest
import zstandard

from hazeline.llm import queries
from hazeline.llm.warc import read_warc, write_warc
from hazeline.llm.zstd_archives import iter_archive_records
from hazeline.sources.files import Folder
from hazeline.workspace import BROADCAST_ROWS_SETTING
from tests.llm.building import generate_prose, make_dataframe, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1(html: str | None) -> str:
    return hashlib.sha1((html or "").encode()).hexdigest()


@pytest.mark.parametrize("broadcast_rows", [1000, -1])
def test_round_trip_stores_large_duplicates_as_revisits(
    spark, setting, tmp_path, broadcast_rows
):
    setting(BROADCAST_ROWS_SETTING, broadcast_rows)
    large, small = "é" * 500, "x" * 999
    responses = [(900, large), (900, large), (2, small), (3, small), (4, None), (5, "")]
    responses += [
        (6, "\r\n\r\nWARC/1.1\r\nPage-ID: 0\r\n\r\n\x00🙂"),
        (None, generate_prose(0, 300_000)),
    ]
    revisits = [(None, large), *((page_id, large) for page_id in range(100, 400))]
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in responses + revisits
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, rows), "digest", "record", "salt", "page"
    )
    write_warc(pages_df, f"{tmp_path}/out")

    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    actual = read_warc(spark, f"{tmp_path}/out").select(*columns).collect()
    payloads = [
        (page_id, (html or "").encode(), sha1(html)) for page_id, html in responses
    ]
    expected = [
        (page_id, "response", None, data, len(data), digest)
        for page_id, data, digest in payloads
    ]
    expected += [
        (page_id, "revisit", 900, None, 1000, sha1(html)) for page_id, html in revisits
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_url_escaping_prevents_header_injection(spark, tmp_path):
    rows = [
        (1, "http://a.example/é x\r\nPage-ID: 7", "a"),
        (2, None, "b"),
        (3, "", "c"),
    ]
    write_warc(make_dataframe(spark, PAGES_SCHEMA, rows), f"{tmp_path}/out")
    actual = sorted(
        read_warc(spark, f"{tmp_path}/out").select("page_id", "url").collect()
    )
    assert actual == [
        (1, "http://a.example/é%20x%0D%0APage-ID:%207"),
        (2, None),
        (3, ""),
    ]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "out"
    template = f"<html><nav>{generate_prose(0, 200)}</nav><p>{{}}</p></html>"
    rows = [
        (i, f"http://a.example/{i}", template.format(generate_prose(i % 390, 30)))
        for i in range(400)
    ]
    warc_date = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    write_warc(
        make_dataframe(spark, PAGES_SCHEMA, rows),
        str(output_dir),
        warc_date,
        archive_bytes=20_000,
    )
    return output_dir


def test_each_record_is_one_frame_decodable_with_archive_dictionary(spark, archives):
    files = {file.name: file.read_bytes() for file in archives.glob("*.warc.zst")}
    assert len(files) > 2
    stored_bytes = no_dict_bytes = 0
    headers = []
    for row in read_warc(spark, str(archives)).collect():
        content = files[row.archive.rpartition("/")[2]]
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
        frame = content[row.offset : row.offset + row.stored_bytes]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        header, block = record.removeprefix(b"WARC/1.1\r\n").split(b"\r\n\r\n", 1)
        headers.append(BytesHeaderParser().parsebytes(header))
        assert block[int(headers[-1]["Content-Length"]) :] == b"\r\n\r\n"
        stored_bytes = stored_bytes + len(frame)
        no_dict_bytes = no_dict_bytes + len(zstandard.compress(record, 6))
    assert stored_bytes < no_dict_bytes / 2 and {
        header["WARC-Date"] for header in headers
    } == {"2024-05-06T07:08:09Z"}

    by_record_id = {header["WARC-Record-ID"]: header for header in headers}
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert (len(by_record_id), len(revisits)) == (400, 10)
    for header in revisits:
        response = by_record_id[header["WARC-Refers-To"]]
        assert response["WARC-Payload-Digest"] == header["WARC-Payload-Digest"]


def test_truncated_or_corrupted_archive_raises(archives):
    content = max((file.read_bytes() for file in archives.glob("*.warc.zst")), key=len)
    with pytest.raises(ValueError, match="ends inside"):
        list(iter_archive_records(content[:-20]))
    with pytest.raises(zstandard.ZstdError):
        list(
            iter_archive_records(
                content[:-10] + bytes([content[-10] ^ 1]) + content[-9:]
            )
        )


def test_empty_input_round_trips_and_existing_path_raises(spark, tmp_path):
    write_warc(make_dataframe(spark, PAGES_SCHEMA, []), f"{tmp_path}/out")
    assert read_warc(spark, f"{tmp_path}/out").collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_warc(make_dataframe(spark, PAGES_SCHEMA, []), f"{tmp_path}/out")


def test_read_rejects_partial_output_until_write_is_rerun(spark, tmp_path, monkeypatch):
    pages_df = make_dataframe(spark, PAGES_SCHEMA, [(n, None, "x") for n in range(6)])
    path = f"{tmp_path}/out"
    original_rename = Folder.rename

    def rename_first_files_only(file, target):
        if "c000" not in file.path:
            raise InterruptedError
        original_rename(file, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", rename_first_files_only)
        write_warc(pages_df, path, archive_bytes=1)
    with pytest.raises(FileNotFoundError, match="again"):
        read_warc(spark, path)
    assert 0 < read_warc(spark, path, marked=False).count() < 6
    write_warc(pages_df, path)
    assert sorted(row.page_id for row in read_warc(spark, path).collect()) == list(
        range(6)
    )


def test_round_trip_query_returns_all_pages(spark, small_tables):
    pages = pq.read_table(f"{small_tables}/pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            len(page["html"].encode()),
            sha1(page["html"]),
            "response",
            None,
        )
        for page in pages
    ]
    assert sorted(queries.warc_round_trip(spark, small_tables).collect()) == sorted(
        expected
    )
