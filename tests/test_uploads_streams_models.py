"""Uploaded files, JSON export, streaming cleaning and the fitted models' invariants."""

from __future__ import annotations

import io
import json
import os
import tempfile
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from incident_lens.operators import cleaning
from incident_lens.plans import classify_jobs
from incident_lens.sources.tables import RAW_REPORT_COLUMNS
from incident_lens.streaming import ingest
from tests.conftest import rows_of_spark


def _xlsx(rows) -> bytes:
    """A minimal one-sheet workbook with inline strings and numbers (made up for the test)."""
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
    body = []
    for i, row in enumerate(rows, start=1):
        cells = "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(row))
        body.append(f'<row r="{i}">{cells}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(body)}'
                                               '</sheetData></worksheet>')
    return buf.getvalue()


# Invented upload files covering quoting, CRLF, padded headers, missing tokens and bad suffixes.
CSV_TEXT = ('ID, Date ,Latitude,Longitude,Description,District,Block\r\n'
            '1,2023-01-16 09:30:00,41.885,-87.625,"fraud, card",1,"12XX ""A"" ST"\r\n'
            '2,2023-01-16 10:30:00,NA,-87.625," multi\nline ",1,X\r\n'
            '2,2023-01-16 10:30:00,NA,-87.625," multi\nline ",1,X\r\n'
            '3,01/17/2023 01:15:00 PM,41.9,-87.7,THREAT,Central,\r\n')


def _files(spark):
    rows = [
        (1, "a.CSV", CSV_TEXT.encode()),
        (2, "b.xlsx", _xlsx([["Description", "District", "Latitude", "Longitude", "Date", "ID"],
                             ["FRAUD", 1, 41.88, -87.63, "2023-01-18 10:00:00", 9000000001],
                             ["FRAUD", 1.0, "41.88", "-87.63", "2023-01-18 11:00:00", 9000000002]])),
        (3, "c.txt", b"whatever"),
        (4, "d.csv", b"ID,Date,Latitude\n1,2023-01-01 10:00:00,41\n"),
        (5, "e.csv", b"ID,Date,Latitude,Longitude,Description,District\n"),
        (6, "damaged.xlsx", b"PK no workbook"),
        (7, "notes.csv", b"Date,Latitude,Longitude,Description,District,Note\n"
                         + b"2023-01-16 09:30:00,41.9,-87.6,FRAUD,1,one\n" * 2
                         + b"2023-01-16 09:30:00,41.9,-87.6,FRAUD,1," + b"long" * 50_000 + b"\n"),
    ]
    return spark.createDataFrame(
        [(i, n, "2024-01-01 00:00:00", c) for i, n, c in rows],
        "file_id long, file_name string, uploaded_at string, content binary").withColumn(
        "uploaded_at", F.to_timestamp("uploaded_at"))


def test_streaming_matches_batch_across_batches_and_restarts(spark, small_folder):
    raw = spark.read.parquet(os.path.join(small_folder, "crime_reports.parquet")).select(*RAW_REPORT_COLUMNS)
    districts = spark.read.parquet(os.path.join(small_folder, "districts.parquet"))
    src = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    # Repeat some rows of the first part inside the last part so copies arrive in different batches.
    parts[2] = parts[2].unionByName(parts[0].limit(25))
    for i, p in enumerate(parts[:2]):
        p.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    out_root = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    stream_src = src + "/*"
    ingest.run_clean_ingest(spark, stream_src, districts, out_root + "/table", out_root + "/ckpt")
    ingest.run_cleaning_report(spark, stream_src, districts, out_root + "/state", out_root + "/ckpt2")
    parts[2].coalesce(1).write.parquet(os.path.join(src, "part2"))
    ingest.run_clean_ingest(spark, stream_src, districts, out_root + "/table", out_root + "/ckpt")
    ingest.run_cleaning_report(spark, stream_src, districts, out_root + "/state", out_root + "/ckpt2")
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    batch = cleaning.clean(everything, districts).select(*cleaning.CLEAN_COLUMNS)
    streamed = spark.read.parquet(out_root + "/table").select(*cleaning.CLEAN_COLUMNS)
    assert rows_of_spark(streamed) == rows_of_spark(batch)
    report = ingest.read_cleaning_report(spark, out_root + "/state").first().asDict()
    want = cleaning.cleaning_report(everything, districts).first().asDict()
    assert all(report[k] == want[k] for k in report)


def test_classifier_laws(spark, small_folder):
    run = classify_jobs.classifier_run(spark, small_folder)
    cat = max(run.k, key=run.k.get)
    tests = run.test_rows(cat)
    for name in ("Logistic Regression", "SVM", "Decision Tree"):
        model, err = run.models_for(name)[cat]
        assert err is None
        probs = model.transform(tests).select("probability").collect()
        assert all(abs(sum(p.probability.toArray()) - 1.0) < 1e-6 for p in probs)
    for name in classify_jobs.classify.MODEL_NAMES:
        for r in run.scores(name).collect():
            assert 0 <= r.accuracy <= 100 and abs(r.recall - r.accuracy) < 1e-6
