"""Zip archive members read back line for line."""

from __future__ import annotations

import zipfile

import pytest

from ratingscope.sources import archives


def _zip(path, members: dict[str, bytes]) -> None:
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)


@pytest.mark.parametrize("batch_lines", [65536, 2])
def test_member_lines_round_trip(spark, tmp_path, monkeypatch, batch_lines):
    monkeypatch.setattr(archives, "BATCH_LINES", batch_lines)
    # Made up for the test: rating lines with a carriage return, a byte that is not UTF-8,
    # a non-ASCII title and a last line without a newline.
    _zip(tmp_path / "a.zip", {
        "drop/ratings.dat": b"1::10::4::978300760\r\n2::10::x::978300761\n3::\xff::5::978300762\n4::11::4.5::978300763",
        "drop/movies.dat": "10::Café (1999)::Drama\n".encode("utf-8"),
    })
    _zip(tmp_path / "b.zip", {"drop/ratings.dat": b""})
    _zip(tmp_path / "c.zip", {"drop/movies.dat": b"11::Other (2001)::Comedy\n", "drop/ratings.dat": b"\n\n5::12::3::978300764\n"})
    (tmp_path / "notes.txt").write_text("not an archive")

    got = sorted(tuple(r) for r in archives.read_archive_lines(spark, str(tmp_path)).collect())
    assert got == [
        ("a.zip", 1, "1::10::4::978300760\r"),
        ("a.zip", 2, "2::10::x::978300761"),
        ("a.zip", 3, "3::�::5::978300762"),
        ("a.zip", 4, "4::11::4.5::978300763"),
        ("b.zip", 1, ""),
        ("c.zip", 1, ""),
        ("c.zip", 2, ""),
        ("c.zip", 3, "5::12::3::978300764"),
        ("c.zip", 4, ""),
    ]
    movies = sorted(tuple(r) for r in archives.read_archive_lines(spark, str(tmp_path), "drop/movies.dat").collect())
    assert movies == [("a.zip", 1, "10::Café (1999)::Drama"), ("a.zip", 2, ""),
                      ("c.zip", 1, "11::Other (2001)::Comedy"), ("c.zip", 2, "")]
