"""Intent tagging: rule order, longest hint wins, person capture."""

from __future__ import annotations

from compare import data_dir

from workwarrant.plans.questions import tag_questions
from workwarrant.sources.extracts import Extracts


def test_rule_order_and_hints(spark):
    x = Extracts(spark, data_dir("sf0.001"))
    site = x.site.select("site_id", "city").orderBy("site_id").first()
    cred = x.qualification.select("qualification_id", "name").orderBy("qualification_id").first()
    # questions made up for the test
    rows = [
        (1, "Who is blocked tomorrow?"),
        (2, "Which compliance training is overdue?"),
        (3, "Is the audit ready?"),
        (4, "Pull up the record for Dana Reyes"),
        (5, f"status at {site.city.lower()}?"),
        (6, f"who holds {cred.name}?"),
        (7, "hello there"),
        (8, "Where is cover thin for compliance?"),
    ]
    df = spark.createDataFrame(rows, "id int, question string")
    out = {r.id: r for r in tag_questions(x, df).collect()}
    assert out[1].intent == "blocked"
    assert out[2].intent == "compliance_overdue"
    assert out[3].intent == "audit_ready"
    assert out[4].intent == "person_record" and out[4].person_hint == "Dana Reyes"
    assert out[5].intent == "audit_ready" and out[5].site_id == site.site_id
    assert out[6].intent == "opportunity" and out[6].qualification_id == cred.qualification_id
    assert out[7].intent == "unmatched"
    assert out[8].intent == "thin_cover"
    assert len(out) == len(rows)
