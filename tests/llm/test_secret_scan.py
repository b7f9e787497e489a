import re
import zlib

import pytest

from fleetlens.llm import secret_scan
from fleetlens.llm.secret_scan import BASE62, find_secrets


def base_spans(text):
    """The three base kinds by plain regular expressions."""
    assign = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if m.end() - m.start() >= 24]
    return sorted(found, key=lambda x: (x[1], ["assign", "access", "hex"].index(x[0])))


def signed(prefix, body):
    value, digits = zlib.crc32(body.encode()), ""
    while len(digits) < 6:
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return prefix + body + digits


# All credentials here are made up for the test.
TEXTS = [
    "", "no secrets", 'Token = "' + "a1" * 20 + '"', "pass password: short, PASSWORD:longer1", "api_key='x' apikey=abcdef",
    "secret:token=abcdefgh", "token=tok token=token=abcdef", "AKIA" + "A1" * 8, "xAKIAAKIA" + "B" * 20, "AKIAshort",
    "é🙂İ token: ünder İ secret = 'abc.def=='", "Key toKen=abcdef ſecret=abcdef", "f" * 23 + " " + "f" * 24 + "g" + "0" * 60,
    "password\n=abcdefg", "password   =   'abcdefg", "token" * 2000 + "=abcdefgh",
]


@pytest.mark.parametrize("text", TEXTS)
def test_base_spans_stay(text):
    assert [s for s in find_secrets(text) if s[0] in ("assign", "access", "hex")] == base_spans(text)


def test_checksum_decides():
    right = signed("ghp_", "q" * 30)
    wrong = right[:-1] + ("0" if right[-1] != "0" else "1")
    assert find_secrets(f"x {right} {wrong}") == [("checked", 2, 42)]


def test_scan_on_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, None, None), (2, TEXTS[2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    out = secret_scan.scan(docs).collect()
    assert [(r.doc_id, [tuple(s) for s in r.secrets]) for r in out] == [(i, find_secrets(t or "")) for i, t, _ in rows]
    assert secret_scan.scan(docs.limit(0)).count() == 0
