import pytest

from blotter.plans.victim_file import public_victim_file, victim_traits


@pytest.mark.parametrize("least", [5, 40])
def test_every_victim_is_published_once_or_withheld(spark, small, tmp_path, least):
    records = public_victim_file(spark, small, str(tmp_path / "file"), least)
    withheld = spark.read.parquet(str(tmp_path / "file" / "withheld")).first().n_victims
    published = records.groupBy().sum("n_victims").first()[0]
    assert published + withheld == victim_traits(spark, small).count()
    assert records.where(f"n_victims < {least}").count() == 0
    assert withheld < least * 10  # only the rare combinations of state and sex


def test_all_are_withheld_when_no_group_is_large_enough(spark, small, tmp_path):
    records = public_victim_file(spark, small, str(tmp_path / "file"), 10**6)
    assert records.count() == 0
    withheld = spark.read.parquet(str(tmp_path / "file" / "withheld")).first().n_victims
    assert withheld == victim_traits(spark, small).count()
