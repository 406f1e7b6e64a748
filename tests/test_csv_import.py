"""Importing CSV extracts: odd but good lines arrive unchanged, malformed ones are set aside whole."""

import os
import tempfile

import pytest

from ledgerlens.sources import extracts, tables

HEADER = "extra,TARGET,SK_ID_CURR\n"
GOOD = [(1, 0.5), (2, None), (2, None), (3, 1e-7), (None, 0.1)]


def write_extract(lines: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "sample_submission.csv"), "w", encoding="utf-8", newline="") as file:
        file.write(HEADER + lines)
    return folder


@pytest.mark.parametrize("odd", ['"a ""b"", c"', '"two\nlines, ""quoted"""', " é ", "NA"])
def test_good_and_malformed_lines(spark, odd):
    # The malformed lines are made up: a text for an id, a field too many, a field too few.
    folder = write_extract(f"{odd},0.5,1\n,,2\n,,2\nx,1.0E-7,3\n,0.1,\n,,bad\n{odd},0.5,1,surplus\nshort,1\n")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = extracts.import_extracts(spark, folder, target, ["sample_submission"]).collect()
    assert {r.column_name: tuple(r[2:]) for r in report} == {
        "SK_ID_CURR": ("bigint", 5, 1, 3, 3), "TARGET": ("double", 5, 2, 3, 3)}
    stored = spark.read.parquet(os.path.join(target, "sample_submission.parquet")).collect()
    assert sorted(map(tuple, stored), key=str) == sorted(GOOD, key=str)
    rejected = spark.read.parquet(os.path.join(target, "rejected", "sample_submission.parquet")).collect()
    assert {r.rejected_line for r in rejected} == {",,bad", f"{odd},0.5,1,surplus", "short,1"}
    with pytest.raises(Exception, match="MALFORMED"):
        tables.read_table(spark, folder, "sample_submission").collect()


def test_text_fields_stay_as_written(spark):
    folder = write_extract('"say ""hi""\nnow, é ",0.5,1\n NA ,,2\n"",,3\n')
    path = os.path.join(folder, "sample_submission.csv")
    schema = tables.schema_of("sample_submission").add("extra", "string")
    found = {r.SK_ID_CURR: r.extra for r in tables.read_csv(spark, path, schema).collect()}
    assert found == {1: 'say "hi"\nnow, é ', 2: " NA ", 3: None}


def test_clean_and_empty_extracts(spark):
    for lines, rows in (("a,0.5,1\n", 1), ("", 0)):
        target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        report = extracts.import_extracts(spark, write_extract(lines), target, ["sample_submission"]).collect()
        assert {(r.row_count, r.rejected_lines) for r in report} == {(rows, 0)}
        assert not os.path.exists(os.path.join(target, "rejected"))


def test_only_files_with_malformed_lines_are_parsed_again(spark, monkeypatch):
    folder, target = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    path = os.path.join(folder, "sample_submission.csv")
    os.mkdir(path)
    # The malformed line is made up: a text for an id.
    for name, lines in (("good part", "a,0.5,1\n" * 3000), ("odd part", "a,0.5,2\n,,bad\n")):
        with open(os.path.join(path, f"{name}.csv"), "w", encoding="utf-8") as file:
            file.write(HEADER + lines)
    asked, find = [], extracts.rejected_lines
    monkeypatch.setattr(extracts, "rejected_lines", lambda *given: asked.append(find(*given)) or asked[-1])
    assert extracts.import_extract(spark, folder, target, "sample_submission") == 1
    assert spark.read.parquet(os.path.join(target, "sample_submission.parquet")).count() == 3001
    rejected = spark.read.parquet(os.path.join(target, "rejected", "sample_submission.parquet"))
    assert [r.rejected_line for r in rejected.collect()] == [",,bad"]
    assert len(asked[0].collect()) == 1
    scan = asked[0]._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1
