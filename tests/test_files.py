"""Raw files become line tables with physical line numbers and exact bytes."""

from legwise.sources.files import read_leg_file_lines, read_raw_lines, read_registry_lines


def test_leg_files_to_lines(spark, tmp_path):
    (tmp_path / "legs_202501_p00.csv").write_bytes("﻿Updated on: 2025-02-01\r\n\"A\";\"B\"\r\n\"x\";\"é\"\r\n".encode("utf-8"))
    (tmp_path / "legs_202502_p00.csv").write_bytes(b"Updated on: 2025-03-01\n\"A\";\"B\"\n\n\"y\";\"z\"")
    (tmp_path / "notes.txt").write_bytes(b"ignored")
    rows = sorted(tuple(r) for r in read_leg_file_lines(spark, str(tmp_path)).collect())
    assert rows == [
        ("legs_202501_p00.csv", 1, "﻿Updated on: 2025-02-01"),
        ("legs_202501_p00.csv", 2, '"A";"B"'),
        ("legs_202501_p00.csv", 3, '"x";"é"'),
        ("legs_202502_p00.csv", 1, "Updated on: 2025-03-01"),
        ("legs_202502_p00.csv", 2, '"A";"B"'),
        ("legs_202502_p00.csv", 3, ""),
        ("legs_202502_p00.csv", 4, '"y";"z"'),
    ]


def test_registry_lines_keep_bytes(spark, tmp_path):
    latin = "SBXX;1;Aeródromo São José\n".encode("latin-1")
    utf8 = "SBYY;2;Aeródromo Ilhéus\n".encode("utf-8")
    (tmp_path / "aerodromes_public.csv").write_bytes(b"Updated on: 2025-12-09\nOACI Code;CIAD;Name\n" + latin + utf8)
    rows = {r.line_no: bytes(r.line_bytes) for r in read_registry_lines(spark, str(tmp_path)).collect()}
    assert rows[3] == latin.rstrip(b"\n") and rows[4] == utf8.rstrip(b"\n") and len(rows) == 4


def test_a_blank_last_line_counts(spark, tmp_path):
    (tmp_path / "legs_202501_p00.csv").write_bytes(b"one\ntwo\n\n")
    rows = sorted(tuple(r)[1:] for r in read_leg_file_lines(spark, str(tmp_path)).collect())
    assert rows == [(1, "one"), (2, "two"), (3, "")]


def test_numbers_do_not_depend_on_how_files_are_cut(spark, tmp_path):
    # Made-up files: with a byte-order mark, carriage returns, repeated and empty lines, without a last line feed, empty.
    texts = {
        "a.txt": "﻿one\r\n" + "".join(f"{i % 7} é \r\n\n" for i in range(3000)),
        "b.txt": "x\n" * 500 + "last",
        "c.txt": "﻿only",
        "d.txt": "",
        "e.txt": "\n",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    want = [(n, i, line) for n, t in texts.items() for i, line in enumerate(t.removesuffix("\n").split("\n") if t else [], 1)]
    conf, size = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for piece in ("700", size):
            spark.conf.set(conf, piece)
            assert sorted(map(tuple, read_raw_lines(spark, str(tmp_path)).collect())) == want
    finally:
        spark.conf.set(conf, size)
