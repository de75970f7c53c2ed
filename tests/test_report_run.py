"""The whole report job and the level baseline comparison."""


from demandcast.plans import jobs
from tests.compare import rows_of, same_value


def test_report_job_writes_five_reconciled_views(spark, sf001):
    out = {r["view"]: r for r in jobs.forecast_report_run(spark, sf001).collect()}
    assert set(out) == {"view1_overall_aggregate", "view2_card_type_breakdown", "view3_fps_breakdown",
                        "view4_fps_cardtype_breakdown", "view5_monthly_consumption"}
    assert len({r["report_id"] for r in out.values()}) == 1
    assert out["view1_overall_aggregate"]["num_rows"] == 5
    assert all(r["all_match"] for r in out.values())
    assert out["view3_fps_breakdown"]["num_rows"] == jobs.shop_breakdown(spark, sf001).count()


def test_card_level_baselines_agree_with_their_own_job(spark, sf001):
    levels = jobs.level_baseline_accuracy(spark, sf001)
    assert {r["level"] for r in levels.select("level").distinct().collect()} == {
        "card", "fps", "commodity", "fps_commodity", "card_commodity"}
    card = levels.where("level = 'card'").drop("level")
    a = rows_of(tuple(r) for r in card.collect())
    b = rows_of(tuple(r) for r in jobs.evaluate_baselines(spark, sf001).collect())
    assert all(same_value(x, y) for p, q in zip(a, b) for x, y in zip(p, q)) and len(a) == len(b) == 2
