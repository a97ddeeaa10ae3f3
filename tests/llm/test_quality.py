import random

from starmart.llm import quality


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(4)
    good = ["".join(rng.choice("aeioulmn") for _ in range(4)) for _ in range(200)]
    bad = ["".join(rng.choice("xqzkwy") for _ in range(4)) for _ in range(40)]
    rows = []
    for i in range(1500):  # every fifth document is made of bad words by a third
        words = [rng.choice(bad if i % 5 == 0 and rng.random() < 0.3 else good) for _ in range(60)]
        rows.append((i, " ".join(words), ""))
    docs = spark.createDataFrame([*rows, (5000, None, ""), (5001, "", ""), (None, "x", "")], "doc_id long, text string, key string")
    labelled = spark.createDataFrame([(i,) for i in range(0, 700) if i % 5], "doc_id long")
    model = quality.fit(docs, labelled)
    got = quality.score(docs, model).select("row.doc_id", "kept").collect()
    assert len(got) == len(rows) + 3
    held_out = {r.doc_id: r.kept for r in got if r.doc_id is not None and 700 <= r.doc_id < 1500}
    assert sum(kept for i, kept in held_out.items() if i % 5) >= 0.97 * 640
    assert sum(kept for i, kept in held_out.items() if i % 5 == 0) <= 0.03 * 160

    nothing = quality.fit(docs, labelled.limit(0))
    assert quality.score(docs, nothing).where("not kept").count() == 0
    assert quality.score(docs.limit(0), model).count() == 0
    assert quality.fit(docs.limit(0), labelled).cut == float("-inf")


def test_a_word_that_few_documents_have_is_evidence(spark):
    rng = random.Random(6)
    common = ["".join(rng.choice("aeioulmn") for _ in range(4)) for _ in range(100)]
    rows = [(i, " ".join(rng.choice(common) for _ in range(40)) + " xqz" * (i % 40 == 0)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i,) for i in range(0, 1000, 3) if i % 40], "doc_id long")
    kept = {r.doc_id for r in quality.score(docs, quality.fit(docs, labelled)).where("kept").select("row.doc_id").collect()}
    assert not any(i % 40 == 0 for i in kept)
    assert len(kept) >= 0.97 * 975
