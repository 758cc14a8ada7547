"""Loading raw CSV files: headers, text dates, and rows that break a rule."""

import datetime
import json
import os

import pytest

from blotter.catalog import AGENCIES, VICTIM, Catalog
from blotter.plans.csv_loading import judge_records, load_csv_extract
from blotter.sources.csv import csv_records

TABLES = Catalog((AGENCIES, VICTIM), ())
# Made-up rows for the test: victim 2 lacks its incident, victim 3 has no age that reads as a number,
# the lines of victims 4 and 5 have a field too few and one too many. Agency 5 has no whole date.
VICTIMS = ("VICTIM_ID,incident_id,victim_type_id,age_num,age_code_range_high\n1,10,7,NB,4\n2,,7,30,\n3,10,7,XX,\n"
           "4,10,7,30\n5,10,7,30,,\n")
OFFICE = "agency_id,report_start_date,male_officer+male_civilian\n1,05-JAN-23,7\n2,31-DEC-70,\n3,2023-02-01,1\n4,31-FEB-23,1\n5,2023,1\n"


def _write(folder, files):
    os.makedirs(folder / "QA-2023")
    for name, text in files.items():
        (folder / "QA-2023" / name).write_text(text, encoding="utf-8")
    return str(folder)


def test_rows_are_filtered_by_their_outcome_without_testing_every_rule_again(spark, tmp_path):
    (tmp_path / "victim.csv").write_text(VICTIMS, encoding="utf-8")
    names = ["victim_id", "incident_id", "victim_type_id", "age_num", "age_range_high_num"]
    rows = judge_records(csv_records(spark, [str(tmp_path / "victim.csv")], names), VICTIM)
    plan = rows.where("outcome = 'good'")._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("RLIKE" in line or "CASE" in line for line in filters)
