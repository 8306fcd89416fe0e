def test_each_event_gets_the_state_of_its_time(spark):
    """Against a search of all states: tied times, NULLs, repeated events and a key with most rows."""
    import random
    from telestrata.operators.asof import join_as_of
    rng = random.Random(4)
    key = lambda: rng.choice([1, 1, 1, 2, 3, None])
    states = [(key(), rng.choice([None, *range(60)]), rng.choice([None, 1, 2]), f"s{i}") for i in range(150)]
    events = [(i // 2, key(), rng.choice([None, *range(-5, 70)])) for i in range(300)] + [(500, 9, 3)]
    state_rows = spark.createDataFrame(states, "k long, t int, b int, v string").repartition(5)
    event_rows = spark.createDataFrame(events, "id long, k long, at int").repartition(5)

    def held(k, at):
        known = [(t, b is not None, b or 0, v) for kk, t, b, v in states if None not in (k, at, t) and kk == k and t <= at]
        return max(known)[3] if known else None

    expected = sorted(map(str, ((i, k, at, held(k, at)) for i, k, at in events)))
    for most in (None, 20):
        found = join_as_of(event_rows, state_rows, "k", "at", "t", ["v"], ["b", "v"], max_group_rows=most)
        assert sorted(str(tuple(r)) for r in found.collect()) == expected
