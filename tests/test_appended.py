"""Reading logs from a byte on, against splitting their text at once; the texts are made up for the test."""

import re

import pytest

from tidelog.sources import appended

TEXTS = {
    "plain a.log": b"one\ntwo\n\nfour\n", "open+b.log": b"one\r\ntwo\rthree", "empty.log": b"", "ends.log": b"\r\n\r\r\n\n\r",
    "marked.log": b"\xef\xbb\xbfone\ntwo", "bad.log": b"\xff\xfe\nok\n", "long.log": b"x" * 300 + b"\r\n" + b"y" * 300, "dé%20.log": b"a\n" * 50,
}


def split(text):
    return re.split(rb"\r\n|\n|\r", text.removeprefix(b"\xef\xbb\xbf")) if text else []


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_ranges_share_out_all_lines(tmp_path, size, monkeypatch):
    monkeypatch.setattr(appended, "_STEP", 5)
    for name, text in TEXTS.items():
        (tmp_path / name).write_bytes(text)
        with open(tmp_path / name, "rb") as log:
            got = [line for at in range(0, len(text), size)
                   for line, _ in appended.lines_between(log, 0, at, min(at + size, len(text)), len(text))]
        expected = split(text)
        assert got == (expected[:-1] if expected and not expected[-1] else expected), name
