"""Staging of delivered CSV, JSON and XML bodies, from a table and from storage."""

from __future__ import annotations

import os

import pytest
from wardline.schemas import EMPLOYEE_COLUMNS
from wardline.sources.delivered import UnknownFormat, read_delivered_files, stage_delivered_files

HEADER = ",".join(EMPLOYEE_COLUMNS)
# Two made-up employees; the second has an empty title, a quoted comma and an ampersand.
ROW_A = ["7001", "Ana", "Reed", "010", "Ward A", "-", "Ward Mgr II", "9000", "2015-03-02", "01-01-1700", "",
         "1980-01-15", "1", "North"]
ROW_B = ["7002", "Bo", "Lind", "20", "Stores, Supply & Co", "7001", "", "6000", "2018/07/09", "06-07-2021",
         "Resigned", "1990-05-20", "0.9", "South"]


def _csv_line(values):
    return ",".join(f'"{v}"' if "," in v else v for v in values)


def _json(rows, reorder=False):
    objs = []
    for r in rows:
        pairs = list(zip(EMPLOYEE_COLUMNS, r))
        if reorder:
            pairs = pairs[::-1]
        objs.append("{" + ", ".join(f'"{k}": "{v}"' for k, v in pairs) + "}")
    return "[\n" + ",\n".join(objs) + "\n]\n"


def _xml(rows, reorder=False):
    out = ['<?xml version="1.0" encoding="UTF-8"?>', "<EmployeeList>"]
    for r in rows:
        pairs = list(zip(EMPLOYEE_COLUMNS, r))
        if reorder:
            pairs = pairs[::-1]
        out.append("  <Employee>")
        for k, v in pairs:
            v = v.replace("&", "&amp;")
            out.append(f"    <{k}/>" if v == "" else f"    <{k}>{v}</{k}>")
        out.append("  </Employee>")
    out.append("</EmployeeList>")
    return "\n".join(out) + "\n"


def _files(spark, bodies):
    return spark.createDataFrame(
        [(name, "employees", fmt, body) for name, fmt, body in bodies], "filename string, feed string, "
        "file_format string, body string"
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_three_formats_agree(spark):
    csv = "\r\n".join([HEADER, _csv_line(ROW_A), _csv_line(ROW_B)])  # CRLF, no final newline
    files = _files(spark, [("a.csv", "csv", csv), ("a.json", "json", _json([ROW_A, ROW_B], reorder=True)),
                           ("a.xml", "xml", _xml([ROW_A, ROW_B], reorder=True))])
    rows, quarantined = stage_delivered_files(files, "employees")
    by_file = {}
    for r in rows.collect():
        by_file.setdefault(r.filename, []).append(tuple(r)[:-1])
    assert sorted(by_file["a.csv"]) == sorted(by_file["a.json"]) == sorted(by_file["a.xml"])
    b = [r for r in by_file["a.csv"] if r[0] == "7002"][0]
    assert b[EMPLOYEE_COLUMNS.index("department_name")] == "Stores, Supply & Co"
    assert b[EMPLOYEE_COLUMNS.index("employee_role")] is None
    assert quarantined.count() == 0


def test_csv_final_newline_and_bad_lines(spark):
    short = ROW_A[:5]
    long = ROW_A + ["extra"]
    csv = "\n".join([HEADER, _csv_line(ROW_A), ",".join(short), ",".join(long), _csv_line(ROW_B)]) + "\n"
    rows, quarantined = stage_delivered_files(_files(spark, [("b.csv", "csv", csv)]), "employees")
    assert sorted(r.employee_id for r in rows.collect()) == ["7001", "7002"]
    assert sorted(r.line_number for r in quarantined.collect()) == [3, 4]
    assert all(r.filename == "b.csv" for r in quarantined.collect())


def test_csv_binds_by_header_position(spark):
    cols = list(EMPLOYEE_COLUMNS)[::-1]
    values = dict(zip(EMPLOYEE_COLUMNS, ROW_A))
    csv = ",".join(cols) + "\n" + ",".join(values[c] for c in cols) + "\n"
    rows, _ = stage_delivered_files(_files(spark, [("c.csv", "csv", csv)]), "employees")
    r = rows.first()
    assert r.employee_id == "7001" and r.location == "North"


def test_single_record_xml(spark):
    rows, _ = stage_delivered_files(_files(spark, [("d.xml", "xml", _xml([ROW_B]))]), "employees")
    got = rows.collect()
    assert len(got) == 1 and got[0].department_name == "Stores, Supply & Co"


def test_unknown_format_is_rejected(spark):
    with pytest.raises(UnknownFormat):
        stage_delivered_files(_files(spark, [("e.txt", "txt", "x")]), "employees")


def test_read_from_storage_keeps_names(spark, scratch):
    names = ["s 1+resend.csv", "plain.json"]
    with open(os.path.join(scratch, names[0]), "w") as f:
        f.write("\n".join([HEADER, _csv_line(ROW_A)]))
    with open(os.path.join(scratch, names[1]), "w") as f:
        f.write(_json([ROW_B]))
    files = read_delivered_files(spark, [os.path.join(scratch, n) for n in names], "employees")
    assert sorted(r.filename for r in files.collect()) == sorted(names)
    rows, _ = stage_delivered_files(files, "employees")
    assert sorted((r.filename, r.employee_id) for r in rows.collect()) == [
        ("plain.json", "7002"), ("s 1+resend.csv", "7001")]


def test_native_readers_agree_with_body_parsing(spark, scratch):
    from wardline.sources.delivered import read_feed

    csv_body = "\r\n".join([HEADER, _csv_line(ROW_A), ",".join(ROW_A[:5]), _csv_line(ROW_B)])
    bodies = {"n 1+x.csv": csv_body, "n2.json": _json([ROW_A, ROW_B], reorder=True),
              "n3.xml": _xml([ROW_A, ROW_B], reorder=True)}
    for name, body in bodies.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(body)
    native = {}
    quarantined = 0
    for fmt in ("csv", "json", "xml"):
        paths = [os.path.join(scratch, n) for n in bodies if n.endswith(fmt)]
        rows, bad = read_feed(spark, paths, fmt, "employees")
        native[fmt] = sorted(tuple(r) for r in rows.collect())
        quarantined += bad.count()
    parsed, parsed_bad = stage_delivered_files(_files(spark, [(n, n.rsplit(".", 1)[1], b) for n, b in bodies.items()]),
                                               "employees")
    expected = sorted(tuple(r) for r in parsed.collect())
    assert sorted(native["csv"] + native["json"] + native["xml"]) == expected
    assert quarantined == parsed_bad.count() == 1
    with pytest.raises(UnknownFormat):
        read_feed(spark, [os.path.join(scratch, "n2.json")], "yaml", "employees")


def test_wide_long_and_padded_values_survive(spark):
    """Invented files: 71 columns, a 100,000-character quoted field, and an XML value with spaces around it."""
    header = ",".join([f"extra{i}" for i in range(69)] + ["first_name", "employee_id"])
    line = ",".join(["x"] * 69 + ['"' + "n," * 50_000 + '"', "77"])
    xml = "<EmployeeList><Employee><employee_id>78</employee_id><first_name> Ann </first_name></Employee></EmployeeList>"
    files = spark.createDataFrame(
        [("wide.csv", "employees", "csv", f"{header}\n{line}\n"), ("padded.xml", "employees", "xml", xml)],
        "filename string, feed string, file_format string, body string",
    )
    staged, quarantined = stage_delivered_files(files, "employees")
    rows = {row.employee_id: row.first_name for row in staged.collect()}
    assert rows == {"77": "n," * 50_000, "78": " Ann "}
    assert quarantined.count() == 0
