import random

from lakemill.llm.mixing import in_turn, mix, source_sizes, training_order, with_targets


def plain_targets(sizes, repeats=3):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free = {}, sum(sizes.values())
    while True:
        rest = [s for s in order if s not in target]
        share = {s: free * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] >= repeats * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = repeats * sizes[s]
        free = sum(sizes.values()) - sum(target.values())


def test_targets_and_taken_words(spark):
    r = random.Random(1)
    rows = [(i, r.choices(["a", "b", "B", "é", None], [60, 5, 5, 1, 3])[0], r.randint(0, 50), "x") for i in range(3000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    sizes = {}
    for _, source, size, _ in rows:
        sizes[source] = sizes.get(source, 0) + size
    found = mix(sized, with_targets(in_turn(source_sizes(sized))), rows_per_bucket=200).collect()
    expected, taken, early = plain_targets(sizes), dict.fromkeys(sizes, 0), dict.fromkeys(sizes, 0)
    assert len(found) == len(rows) and sorted(x.doc.doc_id for x in found) == list(range(3000))
    for x in found:
        assert abs(x.target - expected[x.doc.source]) < 1e-6 and x.source_size == sizes[x.doc.source]
        assert len(x.positions) <= 3 and all(0 <= p <= 1 for p in x.positions)
        taken[x.doc.source] += len(x.positions) * x.doc.size
        early[x.doc.source] += sum(x.doc.size for p in x.positions if p < 1 / 3)
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= 50
    assert abs(early["B"] / taken["B"] - 1 / 2) < 0.02  # the first source by code points fades out
    assert abs(early["a"] / taken["a"] - 1 / 6) < 0.02
    again = mix(sized.repartition(5), with_targets(in_turn(source_sizes(sized))), rows_per_bucket=200).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_order_repeats_rows_and_keeps_columns(spark):
    rows = [(1, "a b c", "x", "s"), (2, None, "x", None), (2, "", None, None), (None, "d e", "y", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position string")
    found = training_order(docs)
    assert found.columns == docs.columns
    assert sorted(x.text for x in found.where("text > ''").collect()) == ["a b c", "d e"]
    assert training_order(docs.limit(0)).count() == 0
