"""The raw CSV drop parser against Python's csv module, line by line."""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import types as T

from courtside.plans.export import season_export_rows
from courtside.plans.metrics import player_match_stats
from courtside.sources import csv_files, tables

BOM = "\ufeff"


def python_parse(lines: pd.DataFrame, suffix: str, wanted: list[str]):
    """Reference parse with the standard library, one file at a time."""
    rows, bad = {}, set()
    for file, group in lines[lines.file.str.endswith(suffix)].groupby("file"):
        group = group.sort_values("line_no")
        header_line = group[group.line_no == 1].line.iloc[0].lstrip(BOM)
        header = [h.strip() for h in next(csv.reader(io.StringIO(header_line)))]
        for line_no, line in zip(group.line_no, group.line):
            if line_no == 1 or line.strip() == "" or line.lstrip(BOM) == header_line:
                continue
            fields = next(csv.reader(io.StringIO(line)), [])
            if len(fields) != len(header):
                bad.add((file, line_no))
                continue
            values = {}
            for name, value in zip(header, fields):
                value = value.strip()
                if len(value) >= 2 and value[0] == '"' and value[-1] == '"':
                    value = value[1:-1]
                values[name] = None if value in ("NA", "") else value
            rows[(file, line_no)] = {name: values.get(name) for name in wanted}
    return rows, bad


def test_season_export_round_trips_through_csv(spark, sf_small, tmp_path):
    lines = tables.landing_lines(spark, sf_small)
    rows = season_export_rows(lines, seasons=(2015, 2016, 2017, 2018, 2019, 2021, 2022, 2023, 2024), draw="1")
    out = str(tmp_path / "export")
    csv_files.write_csv(rows, out)
    back = csv_files.read_csv(spark, out, rows.schema)
    want = sorted(map(tuple, rows.collect()), key=repr)
    got = sorted(map(tuple, back.collect()), key=repr)
    assert got == want


# Made-up headers with quoted, padded, repeated and empty names; the first "PointNumber" counts.
HEADER = 'junk,"match_id", PointNumber ,,PointNumber,,"Speed_MPH"'


def test_headers_of_many_files_are_found_in_as_many_jobs_as_of_few(spark, tmp_path):
    schema = T.StructType([T.StructField("n", T.IntegerType())])
    jobs = {}
    for files in (2, 12):
        folder = tmp_path / str(files) / "2020"
        folder.mkdir(parents=True)
        for i in range(files):
            (folder / f"{i}-points.csv").write_text(f"n,m\n{i},0\n")
        spark.sparkContext.setJobGroup(f"read {files}", "count the jobs of one read")
        assert csv_files.read_seasons(spark, str(folder.parent), "-points.csv", schema).count() == files
        jobs[files] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"read {files}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[2] == jobs[12] > 0


def test_seasons_read_every_file_by_its_own_header(spark, tmp_path):
    # Made-up files: two events in one season, another column order, a repeated header, and one file in two parts.
    files = {
        "2019/east-points.csv": "match_id,n\n2019-a,1\nmatch_id,n\n2019-a,2\n",
        "2019/west-points.csv": "n,extra,match_id\n3,x,2019-b\n",
        "2019/east-matches.csv": "match_id,n\n2019-a,9\n",
        "season=2020/east-points.csv/part-0.csv": "match_id,n\n2020-a,NA\n",
        "season=2020/east-points.csv/part-1.csv": "match_id,n\n2020-a,5\n",
    }
    for name, text in files.items():
        path = tmp_path / "drop" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    schema = T.StructType([T.StructField("match_id", T.StringType()), T.StructField("n", T.IntegerType())])
    read = lambda ending: {tuple(r) for r in csv_files.read_seasons(spark, str(tmp_path / "drop"), ending, schema).collect()}
    assert read("-points.csv") == {
        ("2019-a", 1, 2019), ("2019-a", 2, 2019), ("2019-b", 3, 2019), ("2020-a", None, 2020), ("2020-a", 5, 2020)
    }
    assert read("-matches.csv") == {("2019-a", 9, 2019)}
    assert read("-draws.csv") == set()
