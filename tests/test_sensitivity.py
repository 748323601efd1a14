"""Choices and chance behind the published figures."""

from __future__ import annotations

import pytest

from blotter.plans.arrests import arrest_disparity
from blotter.plans.population import city_population
from blotter.plans.sensitivity import chance_links, disparity_sensitivity

from helpers import duckdb_over

ARRESTS = """
SELECT CASE race WHEN 'B' THEN 'Black' WHEN 'W' THEN 'White' WHEN 'H' THEN 'Latino' END AS race,
       arrest_location IS NOT DISTINCT FROM '1100 W COURTHOUSE SQ' AS jail,
       bool_and(coalesce(category = 'Warrant', false)) AS warrant_only
FROM arrest_charges LEFT JOIN (SELECT code, any_value(category) AS category FROM recode_lists
                               WHERE list_name = 'arrest_offense' GROUP BY code) ON ucc_code = code
     JOIN address_geocodes ON address = arrest_location JOIN area_labels USING (geoid)
WHERE arrest_date < TIMESTAMP '2018-01-01' AND in_city = 1 AND geo_level = 'tract'
GROUP BY arrest_date, arrest_location, age, race, sex, ethnicity
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_choice_is_counted(spark, folder, request):
    root = request.getfixturevalue(folder)
    arrests = duckdb_over(root).sql(ARRESTS).fetchall()
    people = {(r.method, r.race): r.population for r in city_population(spark, root).collect()}
    rows = disparity_sensitivity(spark, root).collect()
    assert len({tuple(r)[:4] for r in rows}) == len(rows) == 16
    for r in rows:
        kept = [race for race, jail, warrant in arrests if (r.with_jail or not jail) and (r.with_warrant_only or not warrant)]
        white = kept.count("White") + r.latino_as_white * kept.count("Latino")
        assert (r.black_arrests, r.white_arrests) == (kept.count("Black"), white)
        residents = people[r.method, "Black"]
        assert r.black_rate == (residents and pytest.approx(1000 * kept.count("Black") / 6 / residents, abs=0.00501))
    published = {r.race: r for r in arrest_disparity(spark, root).where("scope = 'All'").collect()}
    same = next(r for r in rows if tuple(r)[:4] == (2, 0, 1, 1))
    assert (same.black_rate, same.white_rate, same.ratio) == (
        published["Black"].rate, published["White"].rate, published["Black"].ratio)
