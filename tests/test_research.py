"""What the research extract shows, and what it must not show."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carepath.operators import research
from carepath.plans import queries as q
from carepath.schemas import LAB_AVERAGES

VALUES = ["length_of_stay_days", *LAB_AVERAGES, "readmit_30d"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rare_patients_are_left_out_and_the_rest_is_coded(spark, data_root, folder):
    mart = q.clean_mart_once(spark, f"{data_root}/{folder}")
    rows, groups, first = mart.collect(), defaultdict(set), {}
    band = {r.patient_id: None if r.age is None else min(r.age // 10 * 10, 90) for r in rows}
    for r in rows:
        groups[r.sex, band[r.patient_id]].add(r.patient_id)
        if r.admit_ts:
            first[r.patient_id] = min(first.get(r.patient_id, r.admit_ts), r.admit_ts)
    shown = [r for r in rows if len(groups[r.sex, band[r.patient_id]]) >= 5]
    found = research.research_extract(mart, "made up for this test").collect()

    def by_patient(key, entries):
        own = defaultdict(list)
        for r, entry in entries:
            own[r[key]].append(repr(entry))
        return sorted(sorted(e) for e in own.values())

    expected = [(r, (r.sex, band[r.patient_id], (r.admit_ts - first[r.patient_id]).days if r.admit_ts else None,
                     *[r[v] for v in VALUES])) for r in shown]
    assert by_patient("patient_code", [(r, tuple(r)[1:]) for r in found]) == by_patient("patient_id", expected)


def test_codes_depend_on_the_secret_which_no_plan_shows(spark, sf0001):
    mart = q.clean_mart_once(spark, sf0001)
    one, again, other = (research.research_extract(mart, s) for s in ("first-secret", "first-secret", "second-secret"))
    codes = [{r.patient_code for r in df.collect()} for df in (one, again, other)]
    assert codes[0] == codes[1] and not codes[0] & codes[2]
    assert "first-secret" not in one._jdf.queryExecution().toString()
    with pytest.raises(ValueError, match="secret"):
        research.research_extract(mart, "")


def test_the_extract_is_published_as_it_was_made(spark, sf0001):
    found = q.q_research_extract(spark, sf0001, "made up for this test")
    made = research.research_extract(q.clean_mart(spark, sf0001), "made up for this test")
    assert found.schema.simpleString() == made.schema.simpleString()
    assert found.exceptAll(made).count() == 0 and made.exceptAll(found).count() == 0
    assert found.where(F.col("patient_code").isNull()).count() == 0
