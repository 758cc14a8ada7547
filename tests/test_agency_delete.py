"""Deleting agencies, on a few made-up rows."""

from blotter.plans.agency_delete import LINKS, delete_agencies


def test_few_deleted_agencies_leave_the_other_rows_where_they_are(spark, tmp_path):
    rows = {
        "agencies": ("agency_id long, state_abbr string", [(1, "QC"), (2, "QC"), (3, "QA")]),
        "report_month": ("agency_id long, did long", [(1, 10), (2, 20), (3, 30), *((2, i) for i in range(1000, 3000))]),
        # Incident 201 names agency 2 but none of its reports, so it blocks that agency.
        "incident": ("incident_id long, agency_id long, did long",
                     [(100, 1, 10), (200, 2, 20), (201, 2, None), *((i, 3, 30) for i in range(300, 340))]),
        "offense": ("incident_id long, offense_id long", [(100, 1000), (200, 2000)]),
        "offender": ("incident_id long, offender_id long", [(100, 1)]),
        "victim": ("incident_id long, victim_id long", [(100, 1)]),
        "property": ("incident_id long, property_id long", []),
        "arrestee": ("incident_id long, arrestee_id long", []),
        "weapon": ("offense_id long, weapon_id long", [(1000, 1), (2000, 1)]),
        "victim_offense": ("offense_id long, victim_id long", [(1000, 1), (1000, None)]),
        "victim_offender_rel": ("victim_id long, offender_id long", [(1, 1)]),
        "victim_injury": ("victim_id long, injury_id long", []),
        "property_desc": ("property_id long, prop_desc_id long", []),
    }
    assert rows.keys() == {"agencies", *LINKS}
    for name, (schema, values) in rows.items():
        spark.createDataFrame(values, schema).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    target = tmp_path / "out"
    # Only sizes known before a join starts count here, as with tables too large to wait for.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "5000", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        report = {(r.agency_id, r.table_name): tuple(r)[2:] for r in delete_agencies(spark, str(tmp_path), target=str(target)).collect()}
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert len(report) == 2 * len(rows)
    assert report[1, "incident"] == (1, 0, True) and report[1, "victim_offense"] == (2, 0, True)
    assert report[2, "incident"] == (1, 1, False) and report[2, "weapon"] == (1, 0, False)

    def files(path):
        return sorted(sorted(r.incident_id for r in spark.read.parquet(str(f)).collect() if r.incident_id != 100) for f in path.glob("part-*"))

    assert files(target / "remaining" / "incident") == files(tmp_path / "incident.parquet")
