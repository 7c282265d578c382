"""The register of supply points, worked by hand and updated in parts. The submissions are made up for the test."""

import datetime as dt

from benchmarq.jobs.register import supply_point_register, update_register
from benchmarq.sources.tables import Tables

PREMISES = "DateOfReview,Spidcore,Measure,Action,Issue,TypeOfReviewDropdown,Explanation"
METERS = "DateOfReview,Spid,MeterManufacturer,MeterSerialNo,InitialReadDate,Action,Issue,Explanation"
SEEN, LEAK = "Verified Vacant TBS", "Verified Vacant Leak on Supply"


def premises(date, point, action, explanation=SEEN):
    return f"{date},{point},VAC,{action},x,Site Visit,{explanation}"


def submitted(spark, files):
    rows = [(name, dt.datetime(2026, 1, day), i, line) for name, day, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, file_created_at timestamp, line_no int, line string")


FIRST = [("A-R/1.csv", 1, [PREMISES, premises("1/2/2026", " 77 ", "V"), premises("1/2/2026", "78", "Gone"), premises("soon", "79", "V"), premises("1/2/2026", " ", "V")])]
LATER = [("A-R/2.csv", 2, [PREMISES, premises("1/2/2026", "77", "Verified", LEAK)]),  # the same review, sent again
         ("B-W/1.csv", 1, [PREMISES, premises("3/1/2026", "77", "R")]),
         ("B-W/2.csv", 3, [METERS, "1/2/2026,77,Acme,1,,A/ Assured,>20 METERS STACKED,near"])]


def test_register_by_hand(spark, scratch):
    update_register(spark, submitted(spark, FIRST), scratch)
    got = update_register(spark, submitted(spark, FIRST + LATER), scratch)
    feb, jan = dt.date(2026, 2, 1), dt.date(2026, 1, 3)
    expected = {("77", "VAC", "A-R", "Verified", LEAK, feb, jan, 2, True), ("77", "GIS", "B-W", "Assured", "near", feb, feb, 1, False)}
    assert {tuple(r) for r in got.collect()} == expected
    aside = spark.read.parquet(f"{scratch}/set_aside")
    assert {(r.line_no, r.set_aside, r.batch) for r in aside.collect()} == {(2, "failed checks: action", 1), (3, "no review date", 1), (4, "no supply point", 1)}
    assert {tuple(r) for r in update_register(spark, submitted(spark, FIRST), scratch).collect()} == expected
    assert {tuple(r) for r in update_register(spark, submitted(spark, LATER + FIRST), f"{scratch}/other").collect()} == expected


def test_parts_equal_the_whole(spark, odd, scratch):
    lines = Tables(spark, odd).submission_lines
    whole = sorted(map(str, supply_point_register(spark, odd, f"{scratch}/whole").collect()))
    for k in (1, 0):
        parts = update_register(spark, lines.where(f"crc32(file_path) % 2 = {k}"), f"{scratch}/parts")
    assert whole and sorted(map(str, parts.collect())) == whole
