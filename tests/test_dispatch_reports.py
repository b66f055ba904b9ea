from pyspark.sql import functions as F

from curbside.plans import dispatch


def test_reports_agree_with_the_replay(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    replay = dispatch.replay_dispatch(spark, root)
    matched = replay.where(F.col("cab_id").isNotNull()).count()
    missed = replay.where(F.col("cab_id").isNull()).count()
    util = dispatch.cab_utilisation(spark, root)
    assert util.agg(F.sum("rides")).first()[0] == matched
    hot = dispatch.unmatched_hotspots(spark, root)
    assert (hot.agg(F.sum("unmatched")).first()[0] or 0) == missed
    summary = dispatch.dispatch_summary_by_batch(spark, root)
    totals = summary.agg(F.sum("matched"), F.sum("unmatched")).first()
    assert tuple(totals) == (matched, missed)
    last = summary.orderBy(F.desc("batch_id")).first()
    left = dispatch.final_fleet(spark, root).count()
    assert last["fleet_after"] == left
    curve = dispatch.fleet_size_per_minute(spark, root)
    assert curve.orderBy(F.desc("minute_start")).first()["fleet_after"] == left
    assert tuple(curve.agg(F.sum("matched"), F.sum("requests") - F.sum("matched")).first()) == (matched, missed)
