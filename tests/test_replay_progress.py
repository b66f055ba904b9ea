from curbside.plans import dispatch, legacy


def test_the_last_iteration_changes_no_flags(spark, data_dir):
    rows = dispatch.replay_dispatch_stretches(spark, f"{data_dir}/sf0.001").orderBy("iteration").collect()
    assert [r.iteration for r in rows] == list(range(1, len(rows) + 1))
    assert rows[-1].changed_flags == 0 and all(r.changed_flags > 0 for r in rows[:-1])
    assert all(r.stretches_played <= rows[0].stretches_played for r in rows)


def test_fleet_at_a_round_needs_no_later_rounds(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    _, history = dispatch.replay_tables(spark, root)
    at = dispatch.NOON_BATCH
    want = history.where(f"batch_id <= {at} and (until_batch is null or until_batch > {at})").select("cab_id", "lat", "lon", "batch_id")
    assert sorted(map(tuple, dispatch.fleet_at_batch(spark, root).collect())) == sorted(map(tuple, want.collect())) != []


def test_migrated_rounds_are_whole_numbers_of_64_bits(spark, data_dir):
    assert dict(legacy.import_assignment_docs(spark, f"{data_dir}/sf0.001").dtypes)["batch_id"] == "bigint"
