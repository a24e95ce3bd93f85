"""Finding faults in export files; all file texts are made up for these tests."""

import pytest

from dimforge.model import EXPORT_FIELDS
from dimforge.sources.malformed import first_bad_record, header_mismatches, quarantined_records, scan_records

HEADER = ",".join(EXPORT_FIELDS)
GOOD = ",".join(["x"] * 50)


@pytest.mark.parametrize(("text", "expected"), [
    ("h\na,b\nc\n", (2, 3, "c")),
    ("h\r\na,b\r\n\r\n", (2, 3, "")),
    ('\ufeffh\n"a\n,""b""",b\n"c\r\n1",2,"3\n"\r\nd,e', (2, 4, '"c\r\n1",2,"3\n"')),
    ('h\na,b\na,"b\nc,d\r\n', (2, 3, 'a,"b\nc,d')),
    ('h\na,b\na,"b\nc,d\n\n', (2, 3, 'a,"b\nc,d\n')),
    ('h\na,b"c\n"a"x"y,"b"z\na\rb,c\n,', None),
    ("h", None), ("", None),
    ('"h\na,b', (0, 1, '"h\na,b')),
])
def test_first_bad_record(text, expected):
    found = first_bad_record(text, 2)
    assert (found and tuple(found.values())) == expected


def test_records_cover_the_text():
    text = 'a,"b\n""c"" ",\r\n\n,,\nlast'
    assert [text[s:e] for s, e, _ in scan_records(text)] == ['a,"b\n""c"" ",', "", ",,", "last"]


def test_headers(spark):
    names = list(EXPORT_FIELDS)
    swapped = [names[1], names[0], *names[2:]]
    renamed = [*names[:4], "mail", *names[5:]]
    headers = {
        "same.csv": "\ufeff" + ",".join(f' "{n.upper()}" '.strip() if i % 2 else f" {n} " for i, n in enumerate(names)) + "\r\n",
        "swapped.csv": ",".join(swapped) + "\nrow",
        "renamed.csv": ",".join(renamed),
        "short.csv": ",".join(names[:49]) + "\n",
        "long.csv": ",".join([*names, " ", "extra"]) + "\n",
    }
    found = header_mismatches(spark.createDataFrame(list(headers.items()), "file_name string, content string")).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("long.csv", 52, None, "extra", None),
        ("renamed.csv", 5, names[4], "mail", None),
        ("short.csv", 50, names[49], None, None),
        ("swapped.csv", 1, names[0], names[1], 2),
        ("swapped.csv", 2, names[1], names[0], 1),
    ]
