"""Archives that other programs wrote: plain gzip members, lengths and digests of other kinds."""

from __future__ import annotations

import gzip

import pytest

from shelfcast.llm import warc


def record(kind: str, block: bytes, **headers: str) -> bytes:
    """A made-up record as a plain gzip member."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{kind}>", "WARC-Date": "2024-01-01T00:00:00Z", **headers}
    head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.0\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")


@pytest.mark.parametrize("size", [0, 10, 3_000_000])
def test_payloads_end_with_their_record(spark, tmp_path, size):
    page = bytes(range(256)) * (size // 256) + b"\r\n\r\n" * (size % 256 // 4)
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    archive = record("warcinfo", b"software: x\r\n") + record("response", http + page, WARC_Payload_Digest="sha256:abc")
    archive += record("metadata", b"") + record("response", http + b"last", WARC_Payload_Digest="sha1:" + warc.payload_digest(b"last"))
    (tmp_path / "other.warc.gz").write_bytes(archive)
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert [r["record_type"] for r in rows] == ["warcinfo", "response", "metadata", "response"]
    assert [bytes(r["payload"]) for r in rows if r["record_type"] == "response"] == [page, b"last"]


def test_records_have_a_date_and_damage_is_noticed(spark, tmp_path):
    assert b"\r\nWARC-Date: 20" in warc.record_bytes({"record_type": "response", "payload": b"x", **{c: None for c in warc.HEADERS if c != "record_type"}})
    bad = record("response", b"HTTP/1.1 200 OK\r\n\r\nchanged", WARC_Payload_Digest="sha1:" + warc.payload_digest(b"original"))
    (tmp_path / "bad.warc.gz").write_bytes(bad)
    with pytest.raises(Exception, match="digest"):
        warc.read_archives(spark, str(tmp_path)).collect()
