from datetime import datetime

from blotter.plans.double_reports import double_reports


def _reports(spark, days, ages=None):
    """Made-up reports of one burglary, one per day given; a null stands for an unknown day."""
    ids = range(1, len(days) + 1)
    ages = ages or ["30"] * len(days)
    found = double_reports(
        spark.createDataFrame([(i, 1, d and datetime(2023, 5, d, 9)) for i, d in zip(ids, days)],
                              "incident_id long, agency_id long, incident_date timestamp_ntz"),
        spark.createDataFrame([(i, 10 * i + k, c, 20) for i in ids for k, c in enumerate(("B1 " if i % 2 else "B1", "B2"))],
                              "incident_id long, offense_id long, offense_code string, location_id long"),
        spark.createDataFrame([], "incident_id long, offender_id long, age_num string, sex_code string"),
        spark.createDataFrame([(i, i, 7, a, None) for i, a in zip(ids, ages)],
                              "incident_id long, victim_id long, victim_type_id long, age_num string, sex_code string"),
        spark.createDataFrame([(1, None)], "agency_id long, state_abbr string"))
    return sorted(map(tuple, found.collect()))


def test_reports_chain_over_days_without_a_gap(spark):
    assert _reports(spark, [3, 1, 2, 5, 6, 9]) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2)]


def test_vague_or_different_reports_match_nothing(spark):
    assert _reports(spark, [None, None]) == []
    assert _reports(spark, [1, 1, 1, 1], ["30", "31", None, None]) == []
    assert _reports(spark, []) == []


def test_equal_entries_count_separately_but_repeated_rows_do_not(spark):
    incidents = spark.createDataFrame([(i, 1, datetime(2023, 5, 1)) for i in (1, 2, 3)],
                                      "incident_id long, agency_id long, incident_date timestamp_ntz")
    offenses = spark.createDataFrame([(1, 10, "B1", 20), (1, 10, "B1", 20), (2, 20, "B1", 20), (3, 30, "B1", 20), (3, 31, "B1", 20)],
                                     "incident_id long, offense_id long, offense_code string, location_id long")
    victims = spark.createDataFrame([(i, i, 7, "30", "F") for i in (1, 2, 3)],
                                    "incident_id long, victim_id long, victim_type_id long, age_num string, sex_code string")
    offenders = spark.createDataFrame([], "incident_id long, offender_id long, age_num string, sex_code string")
    agencies = spark.createDataFrame([], "agency_id long, state_abbr string")
    found = double_reports(incidents, offenses, offenders, victims, agencies)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2), (2, 1, 2)]
